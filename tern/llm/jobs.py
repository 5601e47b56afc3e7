"""The corpus jobs: one function of (spark, data_dir) for each operator, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tern.llm import decontamination, embedding_dedup, exact_dedup, line_dedup, mixing, simhash_dedup, token_files, url_filter, whitening
from tern.llm import personal_data as pii
from tern.llm.quality_classifier import quality_scores
from tern.llm.tables import stored
from tern.llm.text_stats import with_statistics
from tern.session import new_work_dir

#: File of the tokenizer in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the corpus's compressed token files."""
    return encode_tokens(table(spark, data_dir, "documents"))


def encode_tokens(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.token_digests(docs, tokenizer, END_ID, new_work_dir(docs.sparkSession, "token-files"))


def _remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document, learnt from the labels of four fifths of the ids."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def quality_labels(labels: DataFrame) -> DataFrame:
    """Ids with remainder 0 are held out, those with remainder 1 calibrate, the others fit."""
    part = _remainder(F.col("doc_id"))
    return labels.where(part != 0).select("doc_id", F.col("quality").alias("label"), (part == 1).alias("calibrates"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    scores = quality_scores(stored(with_statistics(docs), "text-statistics"), quality_labels(labels))
    return scores.select(
        "doc_id", (_remainder(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with identical texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash_dedup.simhash_groups(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


#: Verdicts for whole parts of the web; the longest rule that fits an address wins.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address.

    The block list holds the addresses that were also reached through tracking
    links (``utm_source`` or ``ref`` in the query), which lead to copies.
    """
    tracked = F.col("url").rlike(r"[?&](utm_source|ref)=")
    return url_filter.judge(table(spark, data_dir, "pages"), URL_RULES, tracked)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    return mixing.mix(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies", "places")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return line_dedup.without_repeated_passages(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    return decontamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document: counts by kind, digest and places."""
    return pii.span_report(pii.personal_spans(table(spark, data_dir, "documents")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components of all embeddings, each scaled to variance 1."""
    return whitening.whitened_components(table(spark, data_dir, "embeddings"), components=16)


def near_copies_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label that are nearly equal."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"), least=0.98)
