"""Near-duplicates by SimHash, found through keys from the Golay code that tolerate flipped bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.llm import golay
from tern.llm.components import connected_components
from tern.llm.tables import spread_join, stored

#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Differing bits up to which the keys find every pair.
GUARANTEED_BITS = 4
#: Where a key says of which kind it is.
_KIND_AT = 40
_HASH_SEED = 42
_VOTES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z count as a-z and ASCII white space separates words.  A shorter text is
    one shingle; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(_HASH_SEED)), "<u8", count)
    votes = np.zeros(64, np.int64)
    for i in range(0, count, _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + _VOTES_AT_ONCE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def _segments(batch: pa.RecordBatch) -> list[np.ndarray]:
    values = batch["fingerprint"].to_numpy().view(np.uint64)
    return [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]


def _with_keys(batches: Iterator[pa.RecordBatch], sought: bool) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with its keys, as one that is sought or as one to be found; see :func:`fingerprint_links`."""
    for batch in batches:
        parts = _segments(batch)
        near = [golay.near(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
        own = [(golay.nearest(part)[:, None], np.ones((batch.num_rows, 1), bool)) for part in parts]
        keys, used = [], []
        for kind, (i, j) in enumerate(permutations(range(3), 2), 1):
            keys.append(kind << _KIND_AT | parts[i][:, None] << 12 | near[j][0])
            used.append(near[j][1])
        for (a, a_used), (b, b_used), (c, c_used) in [near] if sought else [[*own[:i], near[i], *own[i + 1 :]] for i in range(3)]:
            keys.append((a[:, :, None, None] << 24 | b[:, None, :, None] << 12 | c[:, None, None, :]).reshape(batch.num_rows, -1))
            used.append((a_used[:, :, None, None] & b_used[:, None, :, None] & c_used[:, None, None, :]).reshape(batch.num_rows, -1))
        table, mask = np.concatenate(keys, axis=1), np.concatenate(used, axis=1)
        ends = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch["fingerprint"], pa.ListArray.from_arrays(pa.array(ends), pa.array(table[mask]))], ["fingerprint", "keys"])


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of different values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    Four flipped bits may leave one of three segments intact.  Then another one has
    at most two of them, and the word halfway between its two values decodes to
    a codeword that both sides reach by one flip: the key is the intact segment and
    that codeword.  Otherwise one segment has at most two flipped bits and the
    others have one each: the key is a codeword for each segment, where the
    sought side tries a flip in all three and the other side in one.

    So equal keys find all pairs, and counting the differing bits drops the
    rest inside the join.  With keys of 33 bits and more, 10^9 random fingerprints
    share keys with less than a hundred others each.
    """
    if not 0 <= max_bits <= GUARANTEED_BITS:
        raise ValueError(f"the keys find pairs of up to {GUARANTEED_BITS} differing bits, not {max_bits}")
    own, sought = (
        distinct.select("fingerprint")
        .mapInArrow(partial(_with_keys, sought=side == "a"), "fingerprint long, keys array<long>")
        .select(F.col("fingerprint").alias(side), F.explode("keys").alias("key"))
        for side in ("b", "a")
    )
    near = (sought["key"] == own["key"]) & (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return sought.join(own.hint("shuffle_hash"), near).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicates: documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links, a row for
    each row of ``docs``.  Copies share a fingerprint and are compared once.
    Null and empty texts have fingerprint zero and are linked like any other.
    A null ``doc_id`` never names a group that has another.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return spread_join(hashed, named, "fingerprint", F.col("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the document that names its group of near-duplicates."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")
