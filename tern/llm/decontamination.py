"""Finding benchmark items inside documents: SimHash of item-sized windows, then exact shingle similarity."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.llm.mixing import WORD

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Fingerprints are cut into so many blocks.  Two that differ in fewer than twice as many bits
#: have a block that differs in one bit at most.
BLOCKS = 10
#: Words of benchmark items that one pass over the documents looks for.
WORDS_IN_A_PASS = 2_000_000
_EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)
_WORD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _fingerprint(shingles: np.ndarray) -> int:
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    return int(np.packbits(bits.sum(axis=0) * 2 > len(shingles), bitorder="little").view("<u8")[0])


def _near_blocks(fingerprint: int) -> Iterator[tuple[int, int]]:
    """Each block's value and those with one other bit."""
    for block in range(BLOCKS):
        width = int(_EDGES[block + 1] - _EDGES[block])
        value = fingerprint >> int(_EDGES[block]) & (1 << width) - 1
        yield block, value
        yield from ((block, value ^ 1 << bit) for bit in range(width))


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Shared over all shingles, each weighted by how often it occurs."""
    values, places = np.unique(np.concatenate([one, other]), return_inverse=True)
    counts = [np.bincount(part, minlength=len(values)) for part in (places[: len(one)], places[len(one) :])]
    return float(np.minimum(*counts).sum() / np.maximum(*counts).sum())


class ItemIndex:
    """Benchmark items by their shingles and by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[object, str]]):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.shingles, self.sizes, self.prints = [], [], [], []
        places, self.blocks = defaultdict(list), defaultdict(set)
        for item_id, text in items:
            words = text.lower().split()
            if len(words) < SHINGLE_WORDS:
                continue
            hashes = self._hashes(np.array([self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words]))
            for at, value in enumerate(hashes.tolist()):
                places[value].append((len(self.ids), at))
            self.ids.append(item_id)
            self.shingles.append(hashes)
            self.sizes.append(len(words))
            self.prints.append(_fingerprint(hashes))
            for block in range(BLOCKS):
                width = int(_EDGES[block + 1] - _EDGES[block])
                self.blocks[block, self.prints[-1] >> int(_EDGES[block]) & (1 << width) - 1].add(len(self.ids) - 1)
        self.places, self.known = dict(places), np.array(sorted(places), np.uint64)

    @staticmethod
    def _hashes(words: np.ndarray) -> np.ndarray:
        count = len(words) - SHINGLE_WORDS + 1
        values = words.astype(np.uint64)
        return _mixed(sum(values[i : i + count] * factor for i, factor in enumerate(_WORD_FACTORS)))

    def _windows(self, hits: np.ndarray, hashes: np.ndarray, words: int) -> set[tuple[int, int]]:
        """Size and start of every window that shares enough shingles with an item to be similar to it.

        The shared shingles may stand in another order than in the item.
        """
        shared = defaultdict(list)
        for hit in hits.tolist():
            for item in {item for item, _ in self.places[int(hashes[hit])]}:
                shared[item].append(hit)
        windows = set()
        for item, own in shared.items():
            size, count = self.sizes[item], len(self.shingles[item])
            # Of two texts with as many shingles each, similar ones share this many at least.
            needed = math.ceil(2 * count * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) - 1e-9)
            if words <= size:
                needed = math.ceil(LEAST_SIMILARITY * count - 1e-9)  # the text may have fewer shingles
            last = max(0, words - size)
            for first, final in zip(own, own[needed - 1 :]):
                if final - first < count:
                    windows.update((size, start) for start in range(max(0, final - count + 1), min(first, last) + 1))
        return windows

    def find(self, text: str) -> list[tuple[object, int, int, float]]:
        """Item, first word, words and similarity of each place in ``text`` that holds an item."""
        words = text.lower().split()
        if len(words) < SHINGLE_WORDS or not len(self.known):
            return []
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        gaps = np.concatenate([[0], np.cumsum(numbers == 0)])
        whole = np.flatnonzero(gaps[SHINGLE_WORDS:] == gaps[:-SHINGLE_WORDS])
        if not len(whole):
            return []
        hashes = self._hashes(numbers)
        hits = whole[self.known[np.minimum(np.searchsorted(self.known, hashes[whole]), len(self.known) - 1)] == hashes[whole]]
        if not len(hits):
            return []
        if gaps[-1]:  # other words are all number 0 until here; tell them apart
            others: dict[str, int] = {}
            for at in np.flatnonzero(numbers == 0).tolist():
                numbers[at] = -others.setdefault(words[at], len(others) + 1)
            hashes = self._hashes(numbers)
        windows = self._windows(hits, hashes, len(words))
        found = []
        for size, start in windows:
            own = hashes[start : start + size - SHINGLE_WORDS + 1]
            mark = _fingerprint(own)
            near = set().union(*(self.blocks.get(key, ()) for key in _near_blocks(mark)))
            for item in near:
                if self.sizes[item] == size and (self.prints[item] ^ mark).bit_count() < 2 * BLOCKS:
                    alike = similarity(own, self.shingles[item])
                    if alike >= LEAST_SIMILARITY:
                        in_place = np.count_nonzero(own == self.shingles[item][: len(own)])
                        found.append((-alike, -in_place, start, item))
        taken, matches = defaultdict(list), []
        for alike, _, start, item in sorted(found):
            if all(abs(start - other) >= self.sizes[item] for other in taken[item]):
                taken[item].append(start)
                matches.append((self.ids[item], start, min(self.sizes[item], len(words)), -alike))
        return matches


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in parts of bounded size."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    words = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    parts = -(-words // WORDS_IN_A_PASS)
    for part in range(parts):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity`` for every place where a document holds an item.

    Words are compared in lower case, in shingles of five; copies with a
    similarity of 0.8 or more count.  Items and texts that are null or have
    fewer than five words match nothing.  Of overlapping places of an item the
    most similar is returned.  A benchmark too long for one pass is searched
    in several.
    """
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark):

        def searched(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items)
            for batch in batches:
                rows = [(i, *match) for i, text in enumerate(batch["text"]) for match in index.find(text.as_py() or "")]
                at, item, first, words, alike = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(item, pa.int64() if kinds[1] == "bigint" else None),
                     pa.array(first, pa.int64()), pa.array(words, pa.int64()), pa.array(alike, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept."""
    for items in _passes(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items)
            for batch in batches:
                yield batch.filter(pa.array([not index.find(text.as_py() or "") for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
