"""Analyses of the music-service event log: plays, phases around downgrades, sessions between home visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tern.functions import epoch_day, epoch_hour_of_day, unicode_lower
from tern.operators.quality import column_profile
from tern.operators.relational import count_flags_at_or_after, rows_at_max, top_k
from tern.operators.selection import narrowed_median

SONG_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"
GUEST_USER = ""  # logged-out or guest visitors carry an empty user id

# Width in milliseconds of the time buckets that split one user's events across tasks.
HOUR_MS = 3_600_000

PROFILED_COLUMNS = ["length", "itemInSession", "sessionId", "status", "ts"]


def hourly_plays(log: DataFrame) -> DataFrame:
    """Song plays per UTC hour of day (unordered; also usable on a stream)."""
    plays = log.where(F.col("page") == SONG_PAGE).groupBy(epoch_hour_of_day("ts").alias("hour"))
    return plays.agg(F.count(F.lit(1)).alias("plays"))


def plays_per_hour(log: DataFrame) -> DataFrame:
    """Song plays per UTC hour of day, in hour order."""
    return hourly_plays(log).orderBy("hour")


def song_length_medians(log: DataFrame, path: str) -> DataFrame:
    """Median length of the songs played, per subscription level and gender; intermediate tables go under ``path``."""
    plays = log.where(F.col("page") == SONG_PAGE)
    return narrowed_median(plays, ["level", "gender"], "length", path).withColumnRenamed("median", "median_length")


def label_downgrade_phases(log: DataFrame, bucket_width: int = HOUR_MS) -> DataFrame:
    """Each signed-in user's events labelled with the phase they fall in around downgrades.

    ``phase`` counts the user's downgrade events at or after the row's
    timestamp, so phase 0 follows the last downgrade and a downgrade shares its
    phase with the events before it.  Rows without a user or session, and
    guest rows, are dropped.
    """
    signed_in = log.where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & (F.col("userId") != GUEST_USER)
    ).select(
        "userId", "sessionId", "itemInSession", "ts", "page", "level",
        F.coalesce((F.col("page") == DOWNGRADE_PAGE).cast("int"), F.lit(0)).alias("downgraded"),
    )
    labelled = count_flags_at_or_after(signed_in, ["userId"], "ts", "downgraded", "phase", bucket_width)
    return labelled.select("userId", "sessionId", "itemInSession", "ts", "page", "level", "downgraded", "phase")


def mean_songs_between_home_visits(log: DataFrame, advance_by_row: bool = False,
                                   bucket_width: int = HOUR_MS) -> DataFrame:
    """Average songs a user plays between two visits to the home page.

    A song's period is the number of the user's home visits at or after its
    timestamp.  With ``advance_by_row`` the period advances one row at a time
    in the order ts descending, songs before home visits among equal
    timestamps, so a home visit tied with a song no longer counts for it.
    Periods without songs are left out; the guest user '' and the NULL user
    are each one user.
    """
    events = log.where(F.col("page").isin(SONG_PAGE, HOME_PAGE)).select(
        "userId", "ts",
        (F.col("page") == HOME_PAGE).cast("int").alias("is_home"),
        (F.col("page") == SONG_PAGE).alias("is_song"),
    )
    periods = count_flags_at_or_after(events, ["userId"], "ts", "is_home", "period", bucket_width,
                                      strict=advance_by_row)
    songs = periods.where("is_song").groupBy("userId", "period").agg(F.count(F.lit(1)).alias("songs"))
    return songs.agg(F.avg("songs").alias("mean_songs"))


def pages_never_visited_by_guests(log: DataFrame) -> DataFrame:
    """Distinct pages that never appear on a guest ('' user) row."""
    pages = log.where(F.col("page").isNotNull()).select("page").distinct()
    guest_pages = log.where(F.col("userId") == GUEST_USER).select("page").distinct()
    return pages.join(guest_pages, "page", "left_anti")


def page_transitions(log: DataFrame) -> DataFrame:
    """How often each page is opened right after another in the same session, and in how many sessions.

    Equal events count once.  Events are dealt by session, which serves both
    the removal of equal events and the ordering within a session.
    """
    events = log.repartition("sessionId").distinct()
    in_order = Window.partitionBy("sessionId").orderBy("ts", "itemInSession", "page")
    steps = events.select("sessionId", "page", F.lead(F.struct("page")).over(in_order).alias("__next"))
    per_session = steps.where(F.col("__next").isNotNull()).groupBy(
        "page", F.col("__next.page").alias("next_page"), "sessionId"
    ).agg(F.count(F.lit(1)).alias("__n"))
    return per_session.groupBy("page", "next_page").agg(
        F.sum("__n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def count_female_listeners(log: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids with gender 'F'."""
    return log.where(F.col("gender") == "F").agg(F.count_distinct("userId").alias("female_users"))


def _plays_per_artist(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))


def top_artist_by_plays(log: DataFrame) -> DataFrame:
    """The artist with the most song plays; ties go to the smallest artist name."""
    plays = _plays_per_artist(log.where(F.col("page") == SONG_PAGE))
    return top_k(plays, [F.desc("plays"), F.asc("artist")], 1).select("artist", "plays")


def artists_at_max_plays(log: DataFrame) -> DataFrame:
    """Every artist tied for the most rows naming it."""
    return rows_at_max(_plays_per_artist(log), "plays")


def listen_page_catalog(log: DataFrame) -> DataFrame:
    """Pages with their event count and distinct users, in page order."""
    return log.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users")
    ).orderBy("page")


def listen_log_profile(log: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the log's numeric columns."""
    return column_profile(log, PROFILED_COLUMNS)


def song_title_variants(log: DataFrame) -> DataFrame:
    """Song titles grouped case-insensitively: plays and distinct spellings per lower-cased title."""
    songs = log.where((F.col("page") == SONG_PAGE) & F.col("song").isNotNull())
    return songs.groupBy(unicode_lower("song").alias("title")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song").alias("variants")
    )


def approx_daily_listeners(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per UTC day.

    Each day keeps a DataSketches HLL sketch of 2^``lg_config_k`` slots,
    merged map-side: exact while a day has few users, about 0.8% relative
    error when it has many (at the default size).  Ids are prefixed before
    sketching because the sketch skips empty text, and the guest id '' counts.
    """
    user = F.concat(F.lit("u:"), F.col("userId"))
    return log.groupBy(epoch_day("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k)).alias("listeners")
    )


# Reference SQL (DuckDB) of the analyses above.

PLAYS_PER_HOUR_SQL = """
SELECT CAST(floor(ts / 3600000) % 24 AS INTEGER) AS hour, COUNT(*) AS plays
FROM listen_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""

LABEL_DOWNGRADE_PHASES_SQL = """
WITH r AS (
    SELECT userId, sessionId, itemInSession, ts, page, level,
           CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS downgraded
    FROM listen_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> '')
SELECT userId, sessionId, itemInSession, ts, page, level, downgraded,
       CAST(SUM(downgraded) OVER (PARTITION BY userId ORDER BY ts DESC
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM r
"""

MEAN_SONGS_BETWEEN_HOME_VISITS_SQL = """
WITH p AS (
    SELECT userId, page,
           SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM listen_log WHERE page IN ('NextSong', 'Home'))
SELECT AVG(n) AS mean_songs FROM (
    SELECT userId, period, COUNT(*) AS n FROM p WHERE page = 'NextSong' GROUP BY userId, period)
"""

MEAN_SONGS_BETWEEN_HOME_VISITS_ROWS_SQL = """
WITH p AS (
    SELECT userId, page,
           SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId
               ORDER BY ts DESC, CASE WHEN page = 'NextSong' THEN 0 ELSE 1 END, itemInSession DESC, sessionId DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM listen_log WHERE page IN ('NextSong', 'Home'))
SELECT AVG(n) AS mean_songs FROM (
    SELECT userId, period, COUNT(*) AS n FROM p WHERE page = 'NextSong' GROUP BY userId, period)
"""

PAGES_NEVER_VISITED_BY_GUESTS_SQL = """
SELECT DISTINCT page FROM listen_log
WHERE page IS NOT NULL
  AND page NOT IN (SELECT page FROM listen_log WHERE userId = '' AND page IS NOT NULL)
"""

COUNT_FEMALE_LISTENERS_SQL = """
SELECT COUNT(DISTINCT userId) AS female_users FROM listen_log WHERE gender = 'F'
"""

TOP_ARTIST_BY_PLAYS_SQL = """
SELECT artist, COUNT(*) AS plays FROM listen_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist LIMIT 1
"""

ARTISTS_AT_MAX_PLAYS_SQL = """
WITH c AS (SELECT artist, COUNT(*) AS plays FROM listen_log WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT MAX(plays) FROM c)
"""

LISTEN_PAGE_CATALOG_SQL = """
SELECT page, COUNT(*) AS events, COUNT(DISTINCT userId) AS users FROM listen_log GROUP BY page ORDER BY page
"""

LISTEN_LOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS non_null, AVG(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP(CAST({c} AS DOUBLE)) END AS stddev,
       CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max
FROM listen_log"""
    for c in PROFILED_COLUMNS
)

SONG_TITLE_VARIANTS_SQL = """
SELECT lower(song) AS title, COUNT(*) AS plays, COUNT(DISTINCT song) AS variants
FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = """
WITH steps AS (
    SELECT sessionId, page, LEAD(page) OVER w AS next_page, LEAD(1) OVER w AS followed FROM (SELECT DISTINCT * FROM listen_log)
    WINDOW w AS (PARTITION BY sessionId ORDER BY ts NULLS FIRST, itemInSession NULLS FIRST, page NULLS FIRST)),
per_session AS (SELECT page, next_page, sessionId, COUNT(*) AS n FROM steps WHERE followed = 1 GROUP BY ALL)
SELECT page, next_page, CAST(SUM(n) AS BIGINT) AS transitions, COUNT(*) AS sessions FROM per_session GROUP BY ALL
"""

SONG_LENGTH_MEDIANS_SQL = """
SELECT level, gender, MEDIAN(length) AS median_length FROM listen_log
WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY ALL
"""
