"""Exact copies, near copies and repeated passages against brute force."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tern.llm import exact_dedup, golay, line_dedup, simhash_dedup
from tern.llm.components import connected_components
from tests.llm.conftest import ODD_ROWS, PROSE


def test_exact_duplicates_on_odd_rows(documents):
    got = exact_dedup.exact_duplicates(documents(ODD_ROWS)).collect()
    assert len(got) == len(ODD_ROWS)
    groups = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got}
    assert {(1, 2, 3, False), (2, 2, 3, True), (4, 5, 2, False), (5, 5, 2, True), (7, 7, 1, True), (None, None, 1, True)} <= groups


@pytest.mark.parametrize("max_bytes", [4096, 1 << 20])
def test_exact_duplicates_do_not_depend_on_the_filter_size(documents, max_bytes):
    rows = [(i, f"text {i % 700}", "a") for i in range(1000)]
    got = exact_dedup.exact_duplicates(documents(rows), bits_per_text=64, max_filter_bytes=max_bytes).collect()
    assert {(r["doc_id"], r["keep_id"]) for r in got} == {(i, i + 700 if i < 300 else i) for i in range(1000)}


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(3).integers(0, 1 << golay.WORD_BITS, 5000)
    indices = golay.nearest(words)
    codewords = indices << 11
    codewords |= golay._remainder(codewords)
    assert np.bitwise_count(codewords ^ words).max() == 3
    assert len(set(golay.nearest(np.arange(1 << 15)).tolist())) <= 4096


def test_codewords_near_a_word_are_those_of_all_flips():
    words = np.random.default_rng(4).integers(0, 1 << 21, 300)
    table, used = golay.near(words, 21)
    for word, found, mask in zip(words, table, used):
        flipped = np.array([word, *(word ^ 1 << bit for bit in range(21))])
        assert found[mask].tolist() == sorted(set(golay.nearest(flipped).tolist()))


def test_few_unlike_fingerprints_share_a_key():
    values = np.random.default_rng(6).integers(-(1 << 63), 1 << 63, 20000)
    batch = pa.RecordBatch.from_arrays([pa.array(values)], ["fingerprint"])
    sought, own = (next(simhash_dedup._with_keys([batch], side))["keys"].flatten().to_numpy() for side in (True, False))
    kinds, counts = np.unique(own, return_counts=True)
    at = np.searchsorted(kinds, sought).clip(max=len(kinds) - 1)
    shared = counts[at][kinds[at] == sought].sum() / len(values) ** 2
    assert shared < 60 / len(values)  # each meets itself, under several keys, and hardly any other


def test_every_split_of_four_flipped_bits_is_found():
    rng = np.random.default_rng(8)
    for split in [(4, 0, 0), (0, 4, 0), (0, 0, 4), (3, 1, 0), (0, 3, 1), (1, 0, 3), (2, 2, 0), (0, 2, 2), (2, 0, 2), (2, 1, 1), (1, 2, 1), (1, 1, 2)]:
        a = rng.integers(0, 1 << 63, 300)
        flips = [sum(1 << start + int(b) for (start, width), n in zip(simhash_dedup.SEGMENTS, split) for b in rng.choice(width, n, replace=False)) for _ in a]
        b = (a.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
        keys = [next(simhash_dedup._with_keys([pa.RecordBatch.from_arrays([pa.array(v)], ["fingerprint"])], side))["keys"].to_pylist()
                for v, side in ((a, True), (b, False))]
        assert all(set(x) & set(y) for x, y in zip(*keys))


def test_links_are_all_pairs_within_four_bits(spark):
    rng = np.random.default_rng(5)
    start = rng.integers(-(1 << 63), 1 << 63, 60)
    flips = [sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in (1, 2, 3, 4, 5, 6) for _ in range(10)]
    values = np.concatenate([start, start ^ np.array(flips, np.uint64).view(np.int64), [0, 1, -1]])
    table = spark.createDataFrame([(int(v),) for v in set(values.tolist())], "fingerprint long")
    got = {frozenset(map(int, row)) for row in simhash_dedup.fingerprint_links(table, 4).collect()}
    known = set(values.tolist())
    expected = {frozenset((a, b)) for a in known for b in known if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert got == expected
    with pytest.raises(ValueError):
        simhash_dedup.fingerprint_links(table, 5)


def test_fingerprint_by_its_definition():
    words = "a b c d e A b C d f".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(b"a b\tc d  e A b C\nd f", 4) & (1 << 64) - 1 == expected
    assert simhash_dedup.fingerprint(b" \n", 4) == 0


def test_simhash_groups_on_odd_rows(documents, spark):
    got = {(r["doc_id"], r["component_id"]) for r in simhash_dedup.simhash_groups(documents(ODD_ROWS)).collect()}
    assert {(1, 1), (2, 1), (4, 4), (5, 4), (6, 4), (7, 7), (None, None)} <= got
    kept = simhash_dedup.one_of_each_group(documents(ODD_ROWS))
    assert kept.columns == documents([]).columns
    assert {1, 4, 7} <= {r["doc_id"] for r in kept.collect()} and kept.where("doc_id IN (2, 5, 6)").count() == 0
    assert simhash_dedup.simhash_groups(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 300), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 200: 100, 300: 100}


def test_later_passages_go_and_the_first_stays(documents):
    lines = [" ".join(f"l{i}w{j}" for j in range(20)) for i in range(6)]
    passage = "\n".join(lines[:4])
    rows = [(1, f"intro one\n{passage}\nend", "a"), (2, f"other\n{passage}\ntail", "a"), (3, "\n".join(lines[4:]), "a"),
            (4, lines[4], "a"), (5, f"{lines[0]}\nnew\n{lines[2]}", "a"), *((i and i + 10, t, s) for i, t, s in ODD_ROWS)]
    got = line_dedup.without_repeated_passages(documents(rows)).collect()
    texts = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == len(rows)
    assert texts[1] == rows[0][1] and texts[2] == "other\ntail" and texts[4] == lines[4] and texts[5] == rows[4][1]
    assert texts[11] == PROSE and texts[12] == "" and texts[14] == "" and texts[15] is None and texts[17] == "one"
    assert line_dedup.without_repeated_passages(documents([])).count() == 0
    assert next(r for r in got if r["doc_id"] == 2)["removed_lines"] == 4


def _lines_to_remove(texts, min_words):
    """By definition: lines in a long enough run that has an equal one which ends before it begins."""
    runs, first = [], {}
    for doc_id in sorted(texts):
        lines = [(i, line.strip(" ")) for i, line in enumerate(texts[doc_id].split("\n")) if line.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                content = tuple(line for _, line in lines[a : b + 1])
                if sum(len(line.split()) for line in content) >= min_words:
                    runs.append((content, doc_id, lines[a][0], lines[b][0]))
                    first.setdefault(content, runs[-1][1:])
    removed = set()
    for content, doc_id, start, end in runs:
        if first[content][0] < doc_id or first[content][2] < start:
            removed |= {(doc_id, line) for line in range(start, end + 1)}
    return removed


def test_repeated_passages_by_definition(documents):
    rng = np.random.default_rng(11)
    kinds = [" ".join(f"k{i}w{j}" for j in range(size)) for i, size in enumerate((1, 2, 3, 5, 8, 13))] + ["", " "]
    texts = {i: "\n".join(kinds[k] for k in rng.choice(len(kinds) if i % 3 else 3, rng.integers(1, 14))) for i in range(40)}
    texts[-1] = "\n".join(["same words in each line"] * 6)  # overlapping copies of a run of lines
    found = line_dedup.repeated_passages(documents([(i, text, "a") for i, text in texts.items()]), 10).collect()
    got = {(row["doc_id"], line) for row in found for span in row["spans"] for line in range(span["first"], span["last"] + 1)}
    assert got == _lines_to_remove(texts, 10)
    assert {line for doc_id, line in got if doc_id == -1} == {2, 3, 4, 5}


def test_counts_of_common_texts_are_exact(documents):
    rows = [(i, "same text" if i % 3 else f"text {i}", "a") for i in range(600)]
    sizes = exact_dedup.exact_duplicates(documents(rows)).where("group_size > 1").agg(F.count("*"), F.max("group_size"), F.max("keep_id")).first()
    assert tuple(sizes) == (400, 400, 599)
