"""Schema-on-read analysis of web server access logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tern.functions import log_fields, log_instant, log_parts
from tern.operators.relational import top_k
from tern.operators.selection import frequent_top_k

NOT_FOUND = 404


def parse_access_log(lines: DataFrame, column: str = "value") -> DataFrame:
    """One parsed row per raw line; lines that do not match the log format give all-NULL rows.

    The groups are projected once as an array and the fields taken from it,
    so each line is matched by the pattern twice at most.
    """
    return lines.select(log_parts(column).alias("__parts")).select(*log_fields("__parts"))


def _top_groups(parsed: DataFrame, column: str, k: int) -> DataFrame:
    counts = parsed.groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    return top_k(counts, [F.desc("lines"), F.asc_nulls_last(column)], k)


def access_top_hosts(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most lines; unparsed lines form a NULL host that may rank."""
    return _top_groups(parsed, "host", k)


def access_top_endpoints(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints; unparsed lines form a NULL endpoint that may rank."""
    return _top_groups(parsed, "endpoint", k)


def access_largest_responses(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size, with their endpoints."""
    largest = top_k(parsed.select("endpoint", "content_size"), [F.desc_nulls_last("content_size"), F.asc("endpoint")], k)
    return largest.where(F.col("content_size").isNotNull())  # ahead of the limit this would match each line twice


def access_status_counts(parsed: DataFrame) -> DataFrame:
    """Lines per response status; unparsed lines count under NULL."""
    return parsed.groupBy("response_code").agg(F.count(F.lit(1)).alias("lines"))


def _instants(parsed: DataFrame, *columns: str) -> DataFrame:
    """Host, instant and ``columns`` of every line whose time is valid.

    Invalid times are dropped by exploding an empty array rather than by a
    filter: a filter would be pushed below the parsing projection and repeat
    the pattern match, while this keeps one match per line.
    """
    instant = log_instant("date_time")
    return parsed.select("host", *columns, F.explode(F.when(instant.isNotNull(), F.array(instant))).alias("__instant"))


def access_requests_per_hour(parsed: DataFrame) -> DataFrame:
    """Requests per UTC clock hour of the log's own timestamps (offsets applied)."""
    seconds = F.unix_seconds("__instant")
    hour_start = F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
    return _instants(parsed).groupBy(hour_start.alias("hour_start")).agg(F.count(F.lit(1)).alias("requests"))


def access_not_found_endpoints(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints most often answered with 404."""
    # As in _instants, a filter would match each line twice.
    missing = parsed.select(F.explode(F.when(F.col("response_code") == NOT_FOUND, F.array("endpoint"))).alias("endpoint"))
    counts = missing.groupBy("endpoint").agg(F.count(F.lit(1)).alias("lines"))
    return top_k(counts, [F.desc("lines"), F.asc_nulls_last("endpoint")], k)


def _utc_day() -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds("__instant") / 86400).cast("int"))


def access_daily_unique_hosts(parsed: DataFrame) -> DataFrame:
    """Distinct hosts and requests per UTC day."""
    return _instants(parsed).groupBy(_utc_day().alias("day")).agg(
        F.count_distinct("host").alias("hosts"), F.count(F.lit(1)).alias("requests")
    )


def approx_daily_unique_hosts(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct hosts (a mergeable HLL sketch per day) and exact requests per UTC day.

    Hosts are prefixed before sketching because the sketch skips empty text.
    """
    return _instants(parsed).groupBy(_utc_day().alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("h:"), F.col("host")), lg_config_k)).alias("hosts"),
        F.count(F.lit(1)).alias("requests"),
    )


def busiest_host_pages(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs of host and endpoint with the most requests, to find clients that ask for one page over and over.

    Most pairs are rare, so only likely ones are counted.  Unparsed lines form a pair of NULLs that may rank.
    """
    return frequent_top_k(parsed.select("host", "endpoint"), ["host", "endpoint"], k).withColumnRenamed("rows", "requests")


def _joined_visits(parts: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Parts of visits put together where at most ``gap_seconds`` lie between one and the next of the same ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("visit_start")
    pause = F.unix_seconds("visit_start") - F.unix_seconds(F.lag("visit_end").over(in_time))
    numbered = parts.withColumn("__new", F.when(pause <= gap_seconds, 0).otherwise(1)).withColumn("__visit", F.sum("__new").over(in_time))
    return numbered.groupBy(*keys, "__visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.min_by("entry_endpoint", "visit_start").alias("entry_endpoint"), F.max_by("exit_endpoint", "visit_end").alias("exit_endpoint"),
    ).drop("__visit")


def web_visits(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each host's requests as visits; a pause of more than ``gap_minutes`` ends one.

    Requests of a host in the same second are summed first.  Visits are then
    formed within each hour and joined across hours, so a host with a large share
    of all requests is spread over many tasks, and what meets in one task is a few rows an hour.
    Of several endpoints requested in a visit's first or last second, the smallest counts.
    """
    moments = _instants(parsed, "endpoint", "content_size").groupBy("host", F.col("__instant").alias("visit_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes"),
        F.min("endpoint").alias("entry_endpoint"),
    ).withColumns({"visit_end": F.col("visit_start"), "exit_endpoint": F.col("entry_endpoint"),
                   "__hour": F.floor(F.unix_seconds("visit_start") / 3600)})
    within_hours = _joined_visits(moments, ["host", "__hour"], gap_minutes * 60)
    return _joined_visits(within_hours, ["host"], gap_minutes * 60).select(
        "host", "visit_start", "visit_end", "requests", "bytes", "entry_endpoint", "exit_endpoint")


# Reference SQL (DuckDB) of the analyses above.

PARSE_ACCESS_LOG_SQL = """
WITH m AS (
    SELECT regexp_matches(value, '^(\\S+) (\\S+) (\\S+) \\[([\\w:/]+\\s[+\\-]\\d{4})\\] "(\\S+) (\\S+)\\s*(\\S*)" (\\d{3}) (\\S+)') AS ok,
           regexp_extract(value, '^(\\S+) (\\S+) (\\S+) \\[([\\w:/]+\\s[+\\-]\\d{4})\\] "(\\S+) (\\S+)\\s*(\\S*)" (\\d{3}) (\\S+)',
                          ['host', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', 'protocol',
                           'response_code', 'content_size']) AS g
    FROM access_lines)
SELECT CASE WHEN ok THEN g.host END AS host,
       CASE WHEN ok THEN g.client_identd END AS client_identd,
       CASE WHEN ok THEN g.user_id END AS user_id,
       CASE WHEN ok THEN g.date_time END AS date_time,
       CASE WHEN ok THEN g.method END AS method,
       CASE WHEN ok THEN g.endpoint END AS endpoint,
       CASE WHEN ok THEN g.protocol END AS protocol,
       CASE WHEN ok THEN TRY_CAST(g.response_code AS INTEGER) END AS response_code,
       CASE WHEN ok AND g.content_size = '-' THEN CAST(0 AS BIGINT)
            WHEN ok AND regexp_full_match(g.content_size, '[0-9]+') THEN TRY_CAST(g.content_size AS BIGINT) END
           AS content_size
FROM m
"""

ACCESS_INSTANTS_SQL = f"""
WITH p AS ({PARSE_ACCESS_LOG_SQL}),
t AS (SELECT *, try_strptime(substr(date_time, 1, 20), '%d/%b/%Y:%H:%M:%S') AS local_time,
             CASE WHEN substr(date_time, 22, 1) = '-' THEN -1 ELSE 1 END
                 * (CAST(substr(date_time, 23, 2) AS INTEGER) * 60 + CAST(substr(date_time, 25, 2) AS INTEGER))
                 AS offset_minutes
      FROM p WHERE date_time IS NOT NULL)
SELECT *, local_time - to_minutes(offset_minutes) AS utc_time FROM t WHERE local_time IS NOT NULL
"""

ACCESS_TOP_HOSTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, host NULLS LAST) AS INTEGER) AS rank, host, lines
FROM (SELECT host, COUNT(*) AS lines FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY host)
ORDER BY rank LIMIT 10
"""

ACCESS_TOP_ENDPOINTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, endpoint NULLS LAST) AS INTEGER) AS rank, endpoint, lines
FROM (SELECT endpoint, COUNT(*) AS lines FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY endpoint)
ORDER BY rank LIMIT 10
"""

ACCESS_LARGEST_RESPONSES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY content_size DESC, endpoint) AS INTEGER) AS rank, endpoint, content_size
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE content_size IS NOT NULL
ORDER BY rank LIMIT 10
"""

ACCESS_STATUS_COUNTS_SQL = f"""
SELECT response_code, COUNT(*) AS lines FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY response_code
"""

ACCESS_REQUESTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', utc_time) AS hour_start, COUNT(*) AS requests FROM ({ACCESS_INSTANTS_SQL}) GROUP BY 1
"""

ACCESS_NOT_FOUND_ENDPOINTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, endpoint NULLS LAST) AS INTEGER) AS rank, endpoint, lines
FROM (SELECT endpoint, COUNT(*) AS lines FROM ({PARSE_ACCESS_LOG_SQL}) WHERE response_code = 404 GROUP BY endpoint)
ORDER BY rank LIMIT 10
"""

ACCESS_DAILY_UNIQUE_HOSTS_SQL = f"""
SELECT CAST(utc_time AS DATE) AS day, COUNT(DISTINCT host) AS hosts, COUNT(*) AS requests
FROM ({ACCESS_INSTANTS_SQL}) GROUP BY 1
"""

WEB_VISITS_SQL = f"""
WITH r AS (SELECT host, endpoint, content_size, utc_time, lag(utc_time) OVER (PARTITION BY host ORDER BY utc_time) AS before
           FROM ({ACCESS_INSTANTS_SQL})),
v AS (SELECT *, COUNT(*) FILTER (WHERE before IS NULL OR utc_time - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY host ORDER BY utc_time) AS visit FROM r),
s AS (SELECT *, MIN(utc_time) OVER w AS visit_start, MAX(utc_time) OVER w AS visit_end FROM v WINDOW w AS (PARTITION BY host, visit))
SELECT host, visit_start, visit_end, COUNT(*) AS requests, CAST(SUM(COALESCE(content_size, 0)) AS BIGINT) AS bytes,
       MIN(endpoint) FILTER (WHERE utc_time = visit_start) AS entry_endpoint,
       MIN(endpoint) FILTER (WHERE utc_time = visit_end) AS exit_endpoint
FROM s GROUP BY ALL
"""

BUSIEST_HOST_PAGES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY requests DESC, host NULLS LAST, endpoint NULLS LAST) AS INTEGER) AS rank, host, endpoint, requests
FROM (SELECT host, endpoint, COUNT(*) AS requests FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY ALL)
ORDER BY rank LIMIT 10
"""
