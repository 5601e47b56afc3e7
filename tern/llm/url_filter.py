"""Judging page addresses: explicit rules first, then exact membership in a block list held as Bloom filters."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.llm import bloom
from tern.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
#: Bits a key and hashes of the levels after the first.
_LATER_BITS, _LATER_HASHES = 6, 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict and ``host/path``) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def membership(keys: DataFrame, max_filter_bytes: int = 32 << 20) -> Column | None:
    """An expression over column ``key`` that is true exactly for the listed keys.

    ``keys`` has every key that will be asked about (``key``, and ``listed``).
    The first Bloom filter holds the listed keys, the next one the other keys
    that it lets through, the next one the listed keys which that one lets
    through, and so on until none is.  The first filter without the key gives
    the answer, so nothing is joined.  Null is no key.

    Returns None if the filters would exceed ``max_filter_bytes``; a semi-join
    gives the same answer then.
    """
    known = stored(keys.where("key IS NOT NULL").groupBy("key").agg(F.max("listed").alias("listed")), "keys")
    inside, outside = known.where("listed").select("key"), known.where("NOT listed").select("key")
    n_inside, n_outside = inside.count(), outside.count()
    hashes = max(1, (2 * n_outside // max(1, n_inside)).bit_length())
    bits, used, levels = -(-hashes * 3 // 2), 0, []
    while n_inside:
        segments = bloom.segment_count(n_inside, bits, 1 << 62)
        used += segments * bloom.SEGMENT_BITS // 8
        if used > max_filter_bytes:
            return None
        positions = bloom.bit_positions(F.col("key"), segments, hashes, salt=len(levels))
        level = stored(bloom.build(inside.select(F.explode(F.array(*positions)).alias("position")), segments), "filter")
        levels.append(bloom.may_contain(level.scalar(), positions))
        inside, outside = stored(outside.where(levels[-1]), "let-through"), inside
        n_inside, hashes, bits = inside.count(), _LATER_HASHES, _LATER_BITS
    found = F.lit(False)
    for level in reversed(levels):
        found = level & ~found
    return found


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: Column, max_filter_bytes: int = 32 << 20) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``listed`` is true for the rows whose address (host and path) goes on the
    block list.  Without a fitting rule, all pages with a listed address are
    blocked and the others allowed.  A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce(listed, F.lit(False)).alias("listed"))
    rows = rows.withColumn("key", F.concat("host", "path"))
    blocked = membership(rows.select("key", "listed"), max_filter_bytes)
    if blocked is None:
        keys = rows.where("listed").select("key").distinct().withColumn("found", F.lit(True))
        rows, blocked = rows.join(keys, "key", "left"), F.col("found").isNotNull()
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return rows.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(blocked, BLOCK).otherwise(ALLOW)).alias("verdict"))
