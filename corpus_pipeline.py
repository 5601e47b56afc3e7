"""From raw documents to compressed token ids: reject, de-duplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, data_dir) and works on all rows that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tern.llm import decontamination, jobs, mixing, quality_classifier, simhash_dedup
from tern.llm.tables import stored
from tern.llm.text_stats import with_statistics


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text scores too low go."""
    labels = jobs.quality_labels(jobs.table(spark, data_dir, "labels"))
    labelled = stored(with_statistics(docs), "text-statistics").join(labels, "doc_id")
    return quality_classifier.accepted(docs, quality_classifier.fit(labelled), jobs.LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash_dedup.one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return decontamination.without_benchmark_items(docs, jobs.table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out so that sources come near their target shares."""
    return mixing.mixed(docs)


def encode_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus as compressed token files, with each document's place in them."""
    return jobs.encode_tokens(docs)


STAGES = [
    ("reject low quality", reject_low_quality),
    ("drop near copies", drop_near_copies),
    ("drop benchmark items", drop_benchmark_items),
    ("mix sources", mix_sources),
    ("encode ids", encode_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result being written before the next stage reads it."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline-stage")
    return STAGES[-1][1](spark, docs, data_dir)
