"""Personal data in texts: identifiers by pattern, and the terms that give the same person away."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.llm import bloom
from tern.llm.tables import spread_join, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_SPACES = r"[\x20\x09-\x0D]+"
_EMAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are consumed whole, so long ones are read once.
_IP = re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(rf"[^\x20\x09-\x0D{re.escape(PUNCTUATION)}]+")
#: Bits of a sketch, and how many of them near copies have in common.  Texts that share half of their words share 96 on average.
_SKETCH_BITS, _COPIES_SHARE = 128, 97
_ORDERS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(_SKETCH_BITS)], np.uint64)


def _version() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _EMAIL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, start)
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of every identifier, by kind and then start."""
    found = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if match["rest"] and all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if len(match[0]) > 12:
            digits = _NO_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def _words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and lower-case form of every word that no identifier covers."""
    covered, at = sorted(span[1:] for span in spans), 0
    for match in _WORD.finditer(text):
        while at < len(covered) and covered[at][1] <= match.start():
            at += 1
        if at == len(covered) or covered[at][0] >= match.end():
            yield match.start(), match.end(), match[0].lower()


def _entity(text: str, kind: int, start: int, end: int) -> int:
    value = text[start:end].lower() if kind < 2 else _NO_DIGIT.sub("", text[start:end])
    return xxhash.xxh64_intdigest(f"{kind} {value}") >> 1


def _sketch(words: list[str]) -> list[int]:
    """A bit of the word that comes first in each of the ``_ORDERS``, as two numbers."""
    if not words:
        return [0, 0]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    first = [hashes[np.argmin(hashes * order)] for order in _ORDERS]
    return np.packbits(np.array(first, np.uint64) >> np.uint64(40) & np.uint64(1) == 1).view("<i8").tolist()


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in parts, so that the words of few texts are held at once."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _scan(texts: DataFrame) -> DataFrame:
    """Each row's identifiers and, if it has any, its different words and their sketch."""
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            found, entities, words, sketches = [], [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                own = identifiers(text)
                terms = sorted({word[2] for word in _words(text, own)}) if own else []
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in own])
                entities.append(sorted({_entity(text, *span) for span in own}))
                words.append(terms)
                sketches.append(_sketch(terms) if own else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["version"], pa.array(found, spans), pa.array(entities, pa.list_(pa.int64())),
                 pa.array(words, pa.list_(pa.string())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "version", "spans", "entities", "words", "sketch"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        scanned, f"doc_id {kind}, version long, spans array<struct<kind:int,start:long,end:long>>, "
        "entities array<long>, words array<string>, sketch array<long>"
    )


def _pairs(rows: DataFrame, reveals: Column) -> DataFrame:
    """``profile, seen, term, together``: terms that may reveal identifiers, and in how many texts they meet.

    Identifiers that occur in the same texts share a ``profile`` and are
    counted once.  Those in one text only prove nothing and are left out, and
    so are pairs that meet only in near copies of one text.
    """
    texts = rows.where(F.size("entities") > 0).dropDuplicates(["version"])
    owned = texts.select("version", F.explode("entities").alias("entity"))
    repeated = owned.groupBy("entity").agg(F.count("*").alias("seen"), F.bit_xor(F.xxhash64("version")).alias("profile")).where("seen > 1")
    profiles = spread_join(owned, repeated, "entity", F.col("version")).select("version", "profile", "seen").distinct()
    halves = [F.element_at("sketch", i).alias(f"sketch{i}") for i in (1, 2)]
    terms = stored(texts.join(profiles, "version").select("version", "profile", "seen", *halves, F.explode("words").alias("term")), "texts-with-identifiers")
    firsts = [F.min_by(f"sketch{i}", "version").alias(f"first{i}") for i in (1, 2)]
    joint = terms.groupBy("profile", "seen", "term").agg(F.count("*").alias("together"), *firsts).where("together > 1")
    # A term is in as many texts as it is in texts with identifiers, at least, which settles most terms early.
    nearby = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    likely = spread_join(joint, nearby, "term", F.col("profile")).where(reveals)
    pair = F.xxhash64("profile", "term")
    met = spread_join(terms.withColumn("pair", pair), likely.select(pair.alias("pair"), "first1", "first2"), "pair", F.col("version"))
    differing = sum((F.bit_count(F.col(f"sketch{i}").bitwiseXOR(F.col(f"first{i}"))) for i in (1, 2)), F.lit(0))
    others = F.count_if(differing > _SKETCH_BITS - _COPIES_SHARE)
    return met.groupBy("profile", "seen", "term").agg(F.count("*").alias("together"), others.alias("others")).where("others > 0").drop("others")


def _places(texts: DataFrame) -> DataFrame:
    """``version, terms``: where the words in the column ``wanted`` stand outside identifiers."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            places = []
            for value, sought in zip(batch["text"], batch["wanted"]):
                text, wanted = value.as_py(), set(sought.as_py())
                places.append([{"start": a, "end": b} for a, b, word in _words(text, identifiers(text)) if word in wanted])
            yield pa.RecordBatch.from_arrays([batch["version"], pa.array(places, spans)], ["version", "terms"])

    return texts.select("version", "text", "wanted").mapInArrow(placed, "version long, terms array<struct<start:long,end:long>>")


def personal_spans(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, version, spans, terms`` for every row of ``docs``.

    ``spans`` are the identifiers (``kind``, ``start``, ``end`` in code points).
    ``terms`` are all places, in any text, of words that reveal an identifier:
    the pointwise mutual information of word and identifier over whole texts,
    as a share of the information the identifier carries itself, is at least
    ``threshold``.  How often they meet is judged from the other texts with
    the identifier, leaving out one, so that a single meeting proves nothing
    and two can suffice.  Copies of a text count once.  Null texts count as
    empty.  Rows equal in ``doc_id`` and text have the same spans.
    """
    texts = docs.select("doc_id", "text", _version().alias("version"))
    rows = stored(_scan(texts), "identifiers")
    total = F.lit(float(max(2, rows.select("version").distinct().count())))
    met = F.log2((F.col("together") - 1) / (F.col("seen") - 1) * total / F.col("documents"))
    reveals = (met >= threshold * F.log2(total / F.col("seen"))) & (F.col("seen") < total)
    pairs = stored(_pairs(rows, reveals), "terms-with-identifiers")

    plain = F.translate(F.lower("text"), PUNCTUATION, " " * len(PUNCTUATION))
    words = texts.select("version", F.explode(F.array_distinct(F.split(plain, _SPACES))).alias("term"))
    sought = bloom.among(pairs.select(F.xxhash64("term").alias("key")).distinct())
    held = stored(words.where(sought(F.xxhash64("term"))).distinct(), "texts-with-terms")
    documents = held.groupBy("term").agg(F.count("*").alias("documents"))
    revealing = pairs.join(documents, "term").where(reveals).select("term").distinct()
    wanted = stored(spread_join(held, revealing, "term", F.col("version"), "left_semi").groupBy("version").agg(F.collect_set("term").alias("wanted")), "texts-to-mark")

    marked = bloom.among(wanted.select(F.col("version").alias("key")))
    once = texts.where(marked(F.col("version"))).select("version", "text").dropDuplicates(["version"])
    terms = _places(once.join(wanted, "version"))
    return spread_join(rows.select("doc_id", "version", "spans"), terms, "version", F.col("doc_id"), "left").select(
        "doc_id", "version", "spans", F.coalesce("terms", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("terms")
    )


def sanitised(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text`` with identifiers generalised to their kind and revealing terms removed."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.to_pylist():
                text, end = row["text"], len(row["text"] or "")
                marks = [(s["start"], s["end"], f"[{KINDS[s['kind']]}]") for s in row["spans"]]
                marks += [(s["start"], s["end"], "") for s in row["terms"]]
                for start, stop, instead in sorted(marks, reverse=True):  # of overlapping spans all characters go
                    text = text[:start] + instead + text[min(stop, end) :] if stop <= end else text[:start] + instead + text[end:]
                    end = start
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    found = spans.where((F.size("spans") > 0) | (F.size("terms") > 0)).dropDuplicates(["doc_id", "version"]).withColumnsRenamed({"doc_id": "span_doc"})
    same = F.col("doc_id").eqNullSafe(F.col("span_doc")) & (_version() == F.col("version"))
    hit = docs.select("doc_id", "text").join(found, same, "left")
    empty = {"spans": F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)), "terms": F.coalesce("terms", F.array().cast(found.schema["terms"].dataType))}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return hit.withColumns(empty).select("doc_id", "text", "spans", "terms").mapInArrow(cleaned, f"doc_id {kind}, text string")


def span_report(found: DataFrame) -> DataFrame:
    """Per row of :func:`personal_spans`: counts by kind, a digest of the identifiers and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    base = F.transform("spans", lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    terms = F.transform("terms", lambda s: F.concat_ws(":", F.lit(TERM), s["start"], s["end"]))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"), F.concat_ws(",", base, terms).alias("spans"))
