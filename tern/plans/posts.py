"""Text analysis of forum post titles: word counts and part-of-speech annotation.

The annotation uses a small rule tagger written as Spark expressions, so it
runs inside the JVM on every executor.  It emits Penn Treebank tags in the
same nested shape a trained tagger would (``array<struct<result, metadata>>``
with the token under the metadata key 'word'), so a user's own model can be
swapped in through ``annotate_tokens(..., tagger=...)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.operators.relational import top_k

# Runs of whitespace (space, tab, line breaks) separate the words of a title.
WHITESPACE_RUN = r"\s+"

# Closed word classes of the rule tagger, with their Penn Treebank tags.
DETERMINERS = ["a", "an", "the", "this", "that", "these", "those", "every", "some", "no"]
PREPOSITIONS = ["of", "in", "on", "at", "by", "for", "with", "from", "into", "about", "over",
                "under", "after", "before", "between", "through", "during", "without"]
CONJUNCTIONS = ["and", "or", "but", "nor", "yet", "so"]
PRONOUNS = ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"]

PROPER_NOUN_TAGS = ("NNP", "NNPS")


def _in(word: Column, words: list[str]) -> Column:
    return word.isin(*words)


def rule_tag(token: Column) -> Column:
    """Penn Treebank tag of one token by spelling rules (numbers, punctuation, closed classes, capitals, suffixes)."""
    lower = F.lower(token)
    return (
        F.when(token.rlike(r"^[0-9]+([.,][0-9]+)*$"), F.lit("CD"))
        .when(token.rlike(r"^[^\p{L}\p{N}]+$"), F.lit("."))
        .when(_in(lower, DETERMINERS), F.lit("DT"))
        .when(lower == "to", F.lit("TO"))
        .when(_in(lower, PREPOSITIONS), F.lit("IN"))
        .when(_in(lower, CONJUNCTIONS), F.lit("CC"))
        .when(_in(lower, PRONOUNS), F.lit("PRP"))
        .when(token.rlike(r"^\p{Lu}\p{L}{2,}s$"), F.lit("NNPS"))
        .when(token.rlike(r"^\p{Lu}"), F.lit("NNP"))
        .when(lower.rlike(r"ing$"), F.lit("VBG"))
        .when(lower.rlike(r"ed$"), F.lit("VBD"))
        .when(lower.rlike(r"ly$"), F.lit("RB"))
        .when(lower.rlike(r"s$"), F.lit("NNS"))
        .otherwise(F.lit("NN"))
    )


def title_words(posts: DataFrame) -> DataFrame:
    """Every whitespace-separated token of every non-NULL title, as written (empty tokens included)."""
    titles = posts.where(F.col("data.title").isNotNull())
    return titles.select(F.explode(F.split(F.col("data.title"), WHITESPACE_RUN)).alias("word"))


def title_word_count(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent title tokens, case-sensitive with punctuation kept; ties by token."""
    counts = title_words(posts).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("word")], k)


def annotate_tokens(posts: DataFrame, tagger: Callable[[Column], Column] = rule_tag) -> DataFrame:
    """Each title with ``pos``: one ``{result: tag, metadata: {'word': token}}`` per non-empty token."""
    titles = posts.where(F.col("data.title").isNotNull()).select(
        F.col("data.id").alias("id"), F.col("data.title").alias("text")
    )
    tokens = F.filter(F.split(F.trim(F.col("text")), WHITESPACE_RUN), lambda t: t != "")
    pos = F.transform(
        tokens,
        lambda t: F.struct(tagger(t).alias("result"), F.create_map(F.lit("word"), t).alias("metadata")),
    )
    return titles.withColumn("pos", pos)


ANNOTATED_SCHEMA = "id string, text string, pos array<struct<result:string, metadata:map<string,string>>>"


def annotate_with_model(posts: DataFrame, tag_batch: Callable[[list[list[str]]], list[list[str]]]) -> DataFrame:
    """Annotate titles with a user's own tagging model, run on the executors over Arrow batches.

    ``tag_batch`` receives the token lists of a batch of titles and returns
    one tag per token.  It runs inside ``mapInPandas``, so a model is loaded
    once per task and sees thousands of titles per call, never one row at a
    time.  The output has the same shape as ``annotate_tokens``.
    """
    tokens = F.filter(F.split(F.trim(F.col("data.title")), WHITESPACE_RUN), lambda t: t != "")
    titles = posts.where(F.col("data.title").isNotNull()).select(
        F.col("data.id").alias("id"), F.col("data.title").alias("text"), tokens.alias("tokens")
    )

    def run(batches):
        import pandas as pd

        for batch in batches:
            words = [list(w) for w in batch["tokens"]]
            tags = tag_batch(words)
            pos = [[{"result": t, "metadata": {"word": w}} for w, t in zip(ws, ts)] for ws, ts in zip(words, tags)]
            yield pd.DataFrame({"id": batch["id"], "text": batch["text"], "pos": pos})

    return titles.mapInPandas(run, ANNOTATED_SCHEMA)


def proper_noun_count(annotated: DataFrame) -> DataFrame:
    """How often each token tagged NNP or NNPS occurs, most frequent first."""
    tags = annotated.select(F.explode("pos").alias("tag"))
    nouns = tags.where(F.col("tag.result").isin(*PROPER_NOUN_TAGS))
    return nouns.groupBy(F.col("tag.metadata")["word"].alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    ).orderBy(F.desc("count"), F.asc("word"))


# Reference SQL (DuckDB) of the word count.
TITLE_WORD_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, COUNT(*) AS count
      FROM (SELECT unnest(regexp_split_to_array(data.title, '[ \\t\\n\\r\\f\\v]+')) AS word
            FROM posts WHERE data.title IS NOT NULL)
      GROUP BY word)
ORDER BY rank LIMIT 10
"""
