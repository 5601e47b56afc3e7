"""Quality score, personal data, secrets, benchmark items, addresses, the mix and token files."""

import os
import random
import re
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tern.llm import decontamination, id_codec, mixing, personal_data, quality_classifier, secret_scan, token_files, url_filter
from tern.llm.text_stats import with_statistics
from tests.llm.conftest import ODD_ROWS, PROSE

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_codes_round_trip_and_damage_shows():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0, int), rng.integers(0, 49408, 5000), np.minimum(rng.zipf(1.4, 30000), 49407), np.full(3000, 7), np.arange(id_codec.MOST_KINDS)):
        data = id_codec.encode(ids)
        assert (id_codec.decode(data) == ids).all()
    many = np.minimum(rng.zipf(1.4, 3000), 49407)
    data = id_codec.encode(many)
    assert (id_codec.decode(data, only=1) == many[1024:2048]).all()
    with pytest.raises(ValueError):
        id_codec.decode(data[:-9] + bytes([data[-9] ^ 1]) + data[-8:])


def test_codes_are_shorter_than_general_compression():
    texts = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"), columns=["text"])["text"].to_pylist()
    words = token_files._WordIds(Path(TOKENIZER).read_text(encoding="utf-8"))
    ids = np.concatenate([words.encode(text or "") for text in texts])
    data = id_codec.encode(ids)
    assert (id_codec.decode(data) == ids).all()
    assert len(data) < 0.95 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_remembered_words_give_the_ids_of_whole_texts():
    plain, words = Tokenizer.from_file(TOKENIZER), token_files._WordIds(Path(TOKENIZER).read_text(encoding="utf-8"))
    # Made up: marks after letters and digits, accents in two parts, sigmas, white space and names of special tokens.
    texts = ["Tea, tea. TEA; 12, 3. c!, d., ..", "\u03a3\u0391\u03a3, \u03a3.", "a\u0301.b \u0130X \u00df.", "it's, don't.",
             "\x1c\xa0a\tb.\r\n", "<|ENDOFTEXT|> x", "<|endoftext|> y", " ", ""]
    for text in texts * 2:
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 2)
    plain, words = Tokenizer.from_file(TOKENIZER), token_files._WordIds(Path(TOKENIZER).read_text(encoding="utf-8"))
    for text in ["one two three", "two four, five.", "four six", "one two", "", "six, seven eight nine", "one five. four"]:
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(words.known) + len(words.older) < 14


def test_words_are_encoded_once_whatever_marks_follow_them_and_for_all_tasks():
    plain, text = Tokenizer.from_file(TOKENIZER), Path(TOKENIZER).read_text(encoding="utf-8")
    words = token_files._word_ids(text)
    # Made up: one word with several marks, contractions, and letters of other scripts.
    for line in ["tea) tea?! tea: tea's tea' tea_ tea%%% \"tea\"", "\u00e9t\u00e9; \u0434\u0430! \u8336, \u0915\u093f. \u02b0a \u00aa. na\u00efve... x2) \u00bd."]:
        assert words.encode(line).tolist() == plain.encode(line, add_special_tokens=False).ids
    assert "tea" in words.known and not {"tea)", "tea?!", "tea%%%"} & words.known.keys()
    assert token_files._word_ids(text[:9] + text[9:]) is words


def test_the_tokenizer_starts_no_threads_of_its_own():
    script = """if True:
        import os, sys
        from pathlib import Path
        from tern.llm.token_files import _WordIds
        words = _WordIds(Path(sys.argv[1]).read_text(encoding="utf-8"))
        before = len(os.listdir("/proc/self/task"))
        words.encode(" ".join(map(str, range(2000))))
        print(len(os.listdir("/proc/self/task")) - before)
    """
    env = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"}
    env["PYTHONPATH"] = str(Path(__file__).parents[2])
    assert subprocess.run([sys.executable, "-c", script, TOKENIZER], env=env, capture_output=True, text=True, check=True).stdout == "0\n"


def test_token_files_hold_every_text_in_order(documents, spark, tmp_path):
    rows = ODD_ROWS + [(20, "don't  <|endoftext|>stop\u00a0e\u0301 \n\n", "a")]
    got = [tuple(r) for r in token_files.token_digests(documents(rows), TOKENIZER, 1, str(tmp_path / "ids")).collect()]
    tokenizer, at, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(got, key=lambda r: r[1]) == expected


def test_quality_is_learnt_on_held_out_texts(documents, spark):
    rng = random.Random(4)
    words = [f"w{'abcdefgh'[i % 8]}{'xyz'[i % 3]}{i}" for i in range(300)]
    good = [(i, ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(12)), "a") for i in range(150)]
    bad = [(i, " ".join(w.upper() + "!!" for w in rng.choices(words[:9], k=90)), "a") for i in range(150, 300)]
    stats = with_statistics(documents(good + bad + [(900, None, "a"), (901, "", "a")]))
    labels = spark.createDataFrame([(i, int(i < 150), i % 5 == 1) for i in range(300) if i % 5], "doc_id long, label int, calibrates boolean")
    scores = dict(quality_classifier.quality_scores(stats, labels).collect())
    held_out = [i for i in range(300) if i % 5 == 0]
    assert sum((scores[i] > 0.5) == (i < 150) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= score <= 1 for score in scores.values()) and {900, 901} <= scores.keys()
    none = quality_classifier.quality_scores(stats, labels.limit(0))
    assert {round(r["score"], 1) for r in none.collect()} == {0.5}


def test_isotonic_steps_never_fall():
    places, heights = quality_classifier.isotonic(np.arange(5.0), np.ones(5), np.array([0.0, 1, 0, 1, 1]))
    assert heights.tolist() == [0, 0, 0.5, 0.5, 1, 1] or (np.diff(heights) >= 0).all()
    assert (np.diff(places) >= 0).all()


def test_identifiers_equal_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return [True, kind != 1 or all(int(part) <= 255 for part in value.split(".")),
                13 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]

    rng = random.Random(1)
    # Pieces made up so that addresses, card and phone numbers touch and overlap.
    pieces = ["@", ".", "a", "b.c", "1", "22", "255", "256", " ", "-", "+", "(", ")", "4111111111111111", "0", "x@y.z", "\n", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        expected = [(kind, *m.span()) for kind, p in enumerate(patterns) for m in re.finditer(p, text) if valid(kind, m[0])]
        assert personal_data.identifiers(text) == expected
    assert personal_data.identifiers("a" * 300000 + "1" * 300000) == []


def test_words_that_give_an_address_away_are_found_and_removed(documents):
    # An invented person whose employer is named beside the address in different passages.
    rows = [(i, f"note{i} {chr(97 + i) * 3} from zorblatt by jo@corp.example about item{i}", "a") for i in range(5)]
    docs = documents(rows + [(i + 50, f"plain text number {i} from here by about", "a") for i in range(60)] + [(i and i + 200, t, s) for i, t, s in ODD_ROWS])
    found = personal_data.personal_spans(docs)
    report = {r["doc_id"]: r for r in personal_data.span_report(found).collect()}
    start = rows[0][1].index("zorblatt")
    assert report[0]["n_email"] == 1 and f"term:{start}:{start + 8}" in report[0]["spans"].split(",")
    assert report[50]["spans"] == "" and report[205]["n_phone"] == 0
    texts = dict(personal_data.sanitised(docs, found).collect())
    assert "zorblatt" not in texts[0] and "[email]" in texts[0] and "note0" in texts[0] and texts[201] == PROSE and texts[205] is None


def test_revealing_words_are_removed_far_from_the_address_and_without_it(documents):
    def filler(i):
        return " ".join(f"f{i}x{k}" for k in range(40))

    # An invented person, named far from the address in two texts and without it in a third.
    rows = [(i, f"Zorblatt {filler(i)} jo@corp.example", "a") for i in range(2)] + [(2, f"{filler(2)} ZORBLATT, too", "a")]
    # Copies, exact and with one word changed, of a text with another invented address.
    rows += [(3 + i, f"quillfeather {filler(3)} {word} al@corp.example", "a") for i, word in enumerate(["one", "one", "two"])]
    docs = documents(rows + [(i, filler(i), "a") for i in range(10, 60)])
    texts = dict(personal_data.sanitised(docs, personal_data.personal_spans(docs)).collect())
    assert texts[0] == f" {filler(0)} [email]" and texts[2] == f"{filler(2)} , too"
    assert texts[3] == f"quillfeather {filler(3)} one [email]" and texts[10] == filler(10)


def test_forest_drops_long_words_and_keeps_keys(documents, spark):
    rng = random.Random(6)
    # Keys made up for the test.
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(60)]
    words = ["".join(rng.choices(["tion", "ment", "ance", "ship", "able"], k=6)) for _ in range(60)]
    rows = [(i, f"the tion ment ance ship able password = {keys[i]} and then {words[i]} again", "a") for i in range(60)]
    findings = spark.createDataFrame([(i, value[i], label) for i in range(40) for value, label in ((keys, 1), (words, 0))], "doc_id long, value string, label int")
    docs = documents(rows + [(i and i + 100, t, s) for i, t, s in ODD_ROWS])
    got = secret_scan.scan(docs, findings).where("doc_id BETWEEN 40 AND 59").collect()
    assert len(got) == 40
    assert all(r["secret"] == (r["end"] - r["start"] == 32) for r in got if r["end"] - r["start"] == 32 or not r["secret"])
    assert secret_scan.scan(docs, findings.limit(0)).where("NOT secret").count() == 0


def test_a_scan_follows_observed_metrics(documents, spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Keys made up for the test.
    keys = [f"{i:02d}ab" * 8 for i in range(20)]
    docs = documents([(i, f"password = {key}", "a") for i, key in enumerate(keys)])
    findings = spark.createDataFrame([(i, key, i % 2) for i, key in enumerate(keys)], "doc_id long, value string, label int")
    assert len(secret_scan.scan(docs, findings).collect()) == 20


def test_benchmark_items_are_found_whole_and_slightly_changed(documents, spark):
    item = " ".join(f"q{i}" for i in range(60))
    changed = item.replace("q59", "other")
    half = " ".join(item.split()[:30])
    benchmark = spark.createDataFrame([(1, item, "x"), (2, "too short", "x"), (3, None, "x"), (4, "", "x")], "item_id long, text string, label string")
    rows = [(21, f"{PROSE} {item.upper()} {PROSE}", "a"), (22, f"x {changed} y", "a"), (23, f"x {half} y", "a"), (24, f"{item} z {item}", "a"), *ODD_ROWS]
    docs = documents(rows)
    got = {(r["doc_id"], r["item_id"], r["first_word"]) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == {(21, 1, 240), (22, 1, 1), (24, 1, 0), (24, 1, 61)}
    kept = decontamination.without_benchmark_items(docs, benchmark)
    assert kept.count() == len(rows) - 3 and kept.columns == docs.columns
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_an_item_with_exchanged_halves_is_found(documents, spark):
    words = [f"q{i}" for i in range(60)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = documents([(1, f"{PROSE} {' '.join(words[30:] + words[:30])} {PROSE}", "a")])
    got = decontamination.benchmark_matches(docs, benchmark).collect()
    assert [(r["first_word"], round(r["similarity"], 3)) for r in got] == [(240, 0.867)]


def test_addresses_follow_rules_and_the_exact_list(spark):
    urls = [f"http://h{i}.example.net/p{i}?ref=x" if i % 7 == 0 else f"http://h{i}.example.net/p{i}" for i in range(3000)]
    odd = [None, "", "no scheme", "HTTP://A.Example.ORG", "http://example.org/es/x?y", "http://notexample.org/es/x", "x://example.org/en/12#z", "http://h0.EXAMPLE.net/p0"]
    pages = spark.createDataFrame([(i, url, "x", "x") for i, url in enumerate(urls + odd)], "page_id long, url string, key string, listed string")
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"))
    listed = pages["url"].rlike(r"\?ref=")
    for size in (32 << 20, 0):  # as filters, and as the semi-join beyond their size
        got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(pages, rules, listed, max_filter_bytes=size).collect()}
        assert [got[i][3] for i in range(3000)] == ["allow" if i % 7 else "block" for i in range(3000)]
        assert [got[3000 + i] for i in range(8)] == [
            ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "", None, "allow"),
            ("example.org", "/es/x", "example.org/es/", "block"), ("notexample.org", "/es/x", "org/", "allow"),
            ("example.org", "/en/12", "example.org/en/1", "block"), ("h0.example.net", "/p0", None, "block")]


def test_mix_comes_near_its_targets(documents):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(5000, "w " * 30, "tiny")]
    got = mixing.mix(documents(rows + [(None, None, None)])).collect()
    assert len(got) == len(rows) + 1
    sizes, weights = {}, {"a": 1, "b": 2, "c": 3, "tiny": 1, None: 2}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    targets, left = {}, sum(sizes.values())
    while True:
        open_ = {s: weights[s] for s in sizes if s not in targets}
        over = {s: 3 * sizes[s] for s, w in open_.items() if left * w / sum(open_.values()) > 3 * sizes[s]}
        if not over:
            targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        targets |= over
        left -= sum(over.values())
    for source, target in targets.items():
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target) and abs(sum(r["taken"] for r in own) - target) <= 5
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    assert mixing.mix(documents([])).count() == 0
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(documents(rows + [(None, None, None)])).collect()))


def test_small_sources_reach_their_targets_in_a_large_corpus(spark):
    # Only the sizes of texts count here: five billion words beside sources of 1,000, 6,000 and 20,000.
    sizes = [("a", 50_000_000)] * 100 + [("b", 100)] * 10 + [("c", 600)] * 10 + [("d", 2000)] * 10
    docs = spark.createDataFrame([(i, source, size) for i, (source, size) in enumerate(sizes)], "doc_id long, source string, words long")
    got = mixing.mix(docs, docs["words"]).collect()
    assert [sum(r["taken"] for r in got if r["source"] == source) for source in "bcd"] == pytest.approx([3000, 18_000, 60_000], rel=0.01)


def test_every_stretch_of_the_mix_has_the_target_shares(documents):
    rows = [(i, "w " * (i % 9 + 1), "abbcccccc"[i * 7 % 9]) for i in range(1800)]
    docs = documents(rows)
    got = mixing.mix(docs).collect()
    slots = sorted(place for r in got for place in r["places"])
    assert len(slots) == len(set(slots)) and all(r["copies"] == len(r["places"]) for r in got)
    targets = {r["source"]: r["target"] for r in got}
    ordered = [(r["source"], r["n_words"]) for r in mixing.mixed(docs.selectExpr("*", "size(split(trim(text), ' ')) AS n_words"), "place").orderBy("place").collect()]
    total = sum(n for _, n in ordered)
    assert total == pytest.approx(sum(targets.values()), rel=0.1)
    for start in range(0, len(ordered) - 450, 450):
        stretch = ordered[start : start + 450]
        for source, target in targets.items():
            share = sum(n for s, n in stretch if s == source) / sum(n for _, n in stretch)
            assert share == pytest.approx(target / sum(targets.values()), abs=0.08)


def test_slots_follow_the_cumulative_targets(spark):
    # Two sources of 30 and 70 words that are taken whole: the slot's point tells its source.
    cut = mixing.with_blocks(spark.createDataFrame([(0, 30, 30.0), (1, 70, 70.0)], "source_no int, source_size long, target double"))
    found = {place: r["source_no"] for r in mixing.schedule(cut).collect() for place in r["places"]}
    points = {i: (i + 0.5) * mixing.GOLDEN % 1 for i in range(100)}
    assert found == {i: int(point >= 0.3) for i, point in points.items()}
