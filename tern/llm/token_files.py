"""Writing a corpus as compressed token ids, and reading it back."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tern.llm import id_codec
from tern.llm.tables import arrow_batches, stored

#: Ids after which a row of a token file is full; the last document in it stays whole.
IDS_IN_A_ROW = 1 << 20
#: Texts, and rows of token files, that a task is sent at once.
_TEXTS_AT_ONCE, _ROWS_AT_ONCE = 100, 1
#: A Python worker remembers the ids of this many distinct words, and of those it met in the same number before them.
_REMEMBERED_WORDS = 500_000


class _Asking(dict):
    """A dictionary that asks for what it doesn't hold."""

    def __init__(self, ask: Callable):
        self.ask = ask

    def __missing__(self, key):
        return self.ask(key)


class _WordIds:
    """Ids of whole texts from a tokenizer that ignores case and drops white space, so that each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task on each core. Threads of the tokenizer would wait for each other and keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.older = Tokenizer.from_str(tokenizer_json), _Asking(self._learn), {}
        if self.tokenizer.normalizer is None or self.tokenizer.normalizer.normalize_str("E\u0301\u03a3") != "\u00e9\u03c3":
            raise ValueError("the tokenizer must compose characters and turn them to lower case")
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Words reach the tokenizer in lower case, so it need not normalise them again.
        self.normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None
        self.model, self.letters = self.tokenizer.model, _Asking(self._letter)
        self.keeps_words = all(self._pieces("a" + mark) == ["a", mark] for mark in punctuation)

    def encode(self, text: str) -> np.ndarray:
        # Unlike str.lower, the tokenizer has one lower-case sigma for all places in a word.
        lower = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        if any(token in lower for token in self.special):
            self.tokenizer.normalizer = self.normalizer
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.normalizer = None
            return np.array(ids, "<u4")
        if len(self.known) > _REMEMBERED_WORDS:
            self.known, self.older = _Asking(self._learn), self.known
        return np.frombuffer(b"".join(map(self.known.__getitem__, lower.replace("\n", " ").split(" "))), "<u4")

    def _learn(self, word: str) -> bytes:
        # The tokenizer cuts between a word and the marks after it, so each is remembered by itself.
        stem = word.rstrip(punctuation)
        if len(stem) < len(word) and stem.isalpha() and self.keeps_words:
            return self.known[stem] + self.known[word[len(stem) :]]
        # Words in use move on, so that only those not met for long are forgotten.
        coded = self.known[word] = self.older[word] if word in self.older else self._encode_word(word)
        return coded

    def _encode_word(self, word: str) -> bytes:
        # The tokenizer leaves a word of letters whole for its model, which alone takes half the time.
        if self.keeps_words and word.isalpha() and " " not in (letters := word.translate(self.letters)):
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, word: str) -> list[str]:
        cut = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in cut.pre_tokenize_str(word)] if cut else [word]

    def _letter(self, code: int) -> str:
        """How the model sees a letter within a word; a space if the tokenizer cuts words there."""
        pieces = self._pieces("a" + chr(code))
        seen = self.letters[code] = pieces[0][1:] if len(pieces) == 1 else " "
        return seen


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> _WordIds:
    """One for all tasks that a Python worker runs, as they meet the same words."""
    return _WordIds(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    The tokenizer must ignore case and drop white space.  ``path`` becomes a Parquet folder
    with about a million ids in a row: ``part`` and ``row`` give the order,
    ``doc_ids`` and ``n_tokens`` the documents, ``ids`` the bytes that
    :func:`tern.llm.id_codec.decode` reads.  A null text is an empty one; null
    ``doc_id`` come first, and rows with the same ``doc_id`` follow each other.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, row = _word_ids(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, counts, ids, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            values = [[part], [row], [doc_ids], [counts], [size], [id_codec.encode(np.concatenate(ids))]]
            return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, schema.types)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = np.append(words.encode(text.as_py() or ""), np.uint32(end_id))
                doc_ids.append(doc_id)
                counts.append(len(own))
                ids.append(own)
                size += len(own)
                if size >= IDS_IN_A_ROW:
                    yield full()
                    row, size = row + 1, 0
                    doc_ids, counts, ids = [], [], []
        if ids:
            yield full()

    schema = pa.schema([("part", pa.int32()), ("row", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("total", pa.int64()), ("ids", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(packed, "part int, row int, doc_ids array<long>, n_tokens array<long>, total long, ids binary")
    with arrow_batches(docs.sparkSession, _TEXTS_AT_ONCE):
        rows.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = id_codec.decode(row["ids"]), np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                for i in range(0, len(counts), 1000):
                    some = slice(i, i + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][some], pa.int64()), pa.array(row["start"] + (ends - counts)[some]), pa.array(counts[some]),
                         pa.array([ids[end - n : end].tobytes() for end, n in zip(ends[some], counts[some])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    rows = spark.read.parquet(path)
    before = Window.orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select("part", "row", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    placed = rows.join(starts, ["part", "row"])
    return placed.select("doc_ids", "n_tokens", "start", "ids").mapInArrow(unpacked, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> DataFrame:
    """Write token files under ``path``, read them back and return ``doc_id, start, n_tokens, ids_crc32``."""
    write_token_files(docs, tokenizer_file, end_id, path)
    digests = read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    with arrow_batches(docs.sparkSession, _ROWS_AT_ONCE):
        return stored(digests, "token-digests")
