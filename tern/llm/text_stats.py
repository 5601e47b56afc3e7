"""Statistics of a document's bytes, words and lines, the inputs of the quality score."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_bytes", "log_words", "log_lines", "word_bytes", "line_words", "distinct_words", "distinct_lines",
    "top_word", "upper", "digits", "sentence_marks", "symbols", "non_ascii", "marked_words", "short_words", "longest_line",
)
_LETTERS_UP = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_SENTENCE = np.isin(np.arange(256), list(b".,;:?'-"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_SYMBOLS = np.array([32 < b < 127 and not chr(b).isalnum() and not _SENTENCE[b] for b in range(256)])
_CLASSES = np.stack([_LETTERS_UP, _DIGITS, _SENTENCE, _SYMBOLS, np.arange(256) > 127], axis=1).astype(float)


def statistics(text: bytes) -> np.ndarray:
    """One value for each of ``STATISTICS``; an empty text has zeros."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    if not words:
        return np.zeros(len(STATISTICS))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    visible = max(1, len(text) - int(seen[_SPACE].sum()))
    upper, digits, marks, symbols, other = (seen @ _CLASSES) / visible
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.frombuffer(b"".join([word[-1:] for word in words]), np.uint8)
    return np.array([
        np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), lengths.mean(), np.log1p(len(words) / len(lines)),
        len(counts) / len(words) ** 0.9, len(set(lines)) / len(lines), max(counts.values()) / len(words),
        upper, digits, marks, symbols, other, _SYMBOLS[ends].mean(), (lengths < 3).mean(),
        max(map(len, lines)) / len(text),
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (an array in the order of ``STATISTICS``) of every whole text; null counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py() or b"") for text in batch["text"]]
            values = pa.array(np.concatenate(rows).astype(np.float32) if rows else np.zeros(0, np.float32))
            starts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(starts, values)], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(measured, f"doc_id {kind}, stats array<float>")
