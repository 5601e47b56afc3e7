"""Secrets in texts: every long token is a candidate, and a random forest drops the false positives."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.llm.tables import stored

#: Tokens that may be secrets, for Python's and Java's regular expressions alike.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
FEATURES = (
    "length", "transitions", "digits", "upper", "distinct", "kinds_changed", "dictionary",
    "in_path", "test_path", "assigned", "quoted", "cue_before", "cue_after",
)
CUES = ("password", "passwd", "pwd", "secret", "token", "key", "auth", "credential", "bearer", "private")
DICTIONARY_WORDS = 20_000
_TEST_PATH = re.compile(r"test|example|sample|mock|fixture|docs?\b", re.I)
_CANDIDATE = re.compile(CANDIDATE)
_CLASSES = np.array([chr(b).lower() in "abcdefghijklmnopqrstuvwxyz" and b - 64 or 48 <= b < 58 and 60 or 0 for b in range(128)] + [0] * 128, np.int64)
_KINDS = 64
_HELD_WORDS = 300_000


def corpus_language(docs: DataFrame) -> tuple[np.ndarray, frozenset[str]]:
    """How likely each character follows another in the whole corpus, and its commonest words of 4 to 12 letters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = np.zeros(_KINDS * _KINDS, np.int64), Counter()

        def rows(names: list[str], counts: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["item", "count"])

        def kept() -> pa.RecordBatch:
            known = [word for word in words if 4 <= len(word) <= 12 and word.isalpha()]
            return rows(known, [words[word] for word in known])

        for batch in batches:
            for value in batch["text"]:
                text = value.as_py() or ""
                classes = _CLASSES[np.frombuffer(text.encode(), np.uint8)]
                pairs += np.bincount(classes[:-1] * _KINDS + classes[1:], minlength=len(pairs))
                words.update(text.lower().split())
                if len(words) > _HELD_WORDS:
                    yield kept()
                    words.clear()
        yield kept()
        seen = np.flatnonzero(pairs)
        yield rows([f"{pair} " for pair in seen.tolist()], pairs[seen].tolist())

    counts = stored(docs.select("text").mapInArrow(counted, "item string, count long").groupBy("item").agg(F.sum("count").alias("count")), "language")
    pairs = np.full(_KINDS * _KINDS, 0.5)
    for item, count in counts.where(F.col("item").endswith(" ")).collect():  # one row at most for each pair of characters
        pairs[int(item)] += count
    table = pairs.reshape(_KINDS, _KINDS)
    common = counts.where(~F.col("item").endswith(" ")).orderBy(F.desc("count"), "item").limit(DICTIONARY_WORDS)
    return np.log2(table / table.sum(axis=1, keepdims=True)), frozenset(row["item"] for row in common.collect())


def covered(token: str, words: frozenset[str]) -> float:
    """The share of a token that dictionary words cover, the longest first from the left."""
    at = hits = 0
    while at < len(token):
        size = next((n for n in range(min(12, len(token) - at), 3, -1) if token[at : at + n] in words), 0)
        hits += size
        at += size or 1
    return hits / len(token)


def describe(text: str, start: int, end: int, path: str, transitions: np.ndarray, words: frozenset[str]) -> list[float]:
    """A value for each of ``FEATURES``."""
    token = text[start:end]
    codes = _CLASSES[np.frombuffer(token.encode(), np.uint8)]
    before, after = text[max(0, start - 40) : start].lower(), text[end : end + 40].lower()
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in token)
    return [
        len(token), transitions[codes[:-1], codes[1:]].mean(), kinds.count("d") / len(token), kinds.count("u") / len(token),
        len(set(token)) / len(token), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(token), covered(token.lower(), words),
        token.count("/") + before.endswith((".", "/", ":")), bool(_TEST_PATH.search(path)), bool(re.search(r"[=:]\s*[\"']?$", before)),
        before.endswith(('"', "'")), any(cue in before for cue in CUES), any(cue in after for cue in CUES),
    ]


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, start, end, value, features`` of every candidate in every whole text.

    ``path`` may name the column with a document's file path.  ``value`` is
    the XXH64 of the token, so that the table holds no secrets.
    """
    transitions, words = corpus_language(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, spans, values = [], [], []
            for i, (value, where) in enumerate(zip(batch["text"], batch["path"])):
                text = value.as_py() or ""
                for match in _CANDIDATE.finditer(text):
                    at.append(i)
                    spans.append(match.span())
                    values.append(describe(text, *match.span(), where.as_py() or "", transitions, words))
            tokens = [batch["text"][i].as_py()[a:b] for i, (a, b) in zip(at, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), *(pa.array([span[k] for span in spans], pa.int64()) for k in (0, 1)),
                 pa.array(tokens, pa.string()), pa.array([[float(x) for x in row] for row in values], pa.list_(pa.float64()))],
                ["doc_id", "start", "end", "token", "features"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    where = F.col(path).cast("string") if path else F.lit("")
    rows = docs.select("doc_id", "text", where.alias("path")).mapInArrow(found, f"doc_id {kind}, start long, end long, token string, features array<double>")
    return rows.select("doc_id", "start", "end", F.xxhash64("token").alias("value"), "features")


def scan(docs: DataFrame, findings: DataFrame, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """``doc_id, start, end, score, secret`` of every candidate in ``docs``.

    ``findings`` are labelled ones: ``doc_id``, ``value`` (the token) and
    ``label`` (1: a secret).  They train a random forest on the features of
    the same candidates.  Null and empty texts have no candidates; findings
    that match none are ignored.  Without findings of both kinds nothing is
    known to be harmless, and every candidate stays with score 1.
    """
    found = stored(candidates(docs, path), "secret-candidates")
    known = findings.where("label IS NOT NULL").select("doc_id", F.xxhash64("value").alias("value"), F.col("label").cast("double").alias("label")).distinct()
    training = stored(found.join(known, ["doc_id", "value"]).select(array_to_vector("features").alias("inputs"), "label"), "labelled-candidates")
    if training.select("label").distinct().count() < 2:
        return found.select("doc_id", "start", "end", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=30, maxDepth=6, seed=11).fit(training)
    # The trained model keeps a summary with the session, which can't be sent to tasks once the session has observed metrics. A copy has none.
    scored = forest.copy().transform(found.withColumn("inputs", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "end", score.alias("score"), (score >= threshold).alias("secret"))
