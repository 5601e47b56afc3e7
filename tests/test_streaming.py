"""Streaming jobs stopped and restarted from their checkpoints: nothing lost, nothing counted twice."""

import os

import pytest
from pyspark.sql import functions as F

from tern import schemas, streaming
from tern.plans import clickstream, weblogs


def _events(spark, rows):
    # Listening events made up for the test.
    full = [(None, "Logged In", None, None, 0, None, "free", "GET", page, 1, None, 200, ts, "u")
            for page, ts in rows]
    return spark.createDataFrame(full, schemas.LISTEN_LOG)


def test_plays_per_hour_stream_survives_restart(spark, tmp_path):
    hour = 3_600_000
    batches = [
        [("NextSong", 1 * hour), ("Home", 1 * hour), ("NextSong", 2 * hour + 5)],
        [("NextSong", 1 * hour + 7), ("NextSong", 23 * hour)],  # a late play for hour 1
        [("NextSong", 25 * hour)],
    ]
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    everything = None
    for i, rows in enumerate(batches):
        df = _events(spark, rows)
        df.coalesce(1).write.parquet(os.path.join(landing, f"batch={i}"))
        everything = df if everything is None else everything.unionByName(df)
        streaming.plays_per_hour_stream(spark, landing, result, checkpoint).awaitTermination()
        # Re-running with nothing new must not change the counts.
        streaming.plays_per_hour_stream(spark, landing, result, checkpoint).awaitTermination()
        got = {r.hour: r.plays for r in streaming.read_latest(spark, result).collect()}
        want = {r.hour: r.plays for r in clickstream.plays_per_hour(everything).collect()}
        assert got == want


def test_stream_stopped_after_writing_a_batch_counts_it_once(spark, tmp_path):
    hour = 3_600_000
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    _events(spark, [("NextSong", hour), ("NextSong", hour + 1)]).coalesce(1).write.parquet(os.path.join(landing, "batch=0"))
    streaming.plays_per_hour_stream(spark, landing, result, checkpoint).awaitTermination()
    # The stop came before the stream noted that the batch was done.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    streaming.plays_per_hour_stream(spark, landing, result, checkpoint).awaitTermination()
    assert [tuple(r) for r in streaming.read_latest(spark, result).collect()] == [(1, 2)]
    with pytest.raises(ValueError, match="progress"):
        streaming.plays_per_hour_stream(spark, landing, result, str(tmp_path / "lost"))


def test_status_counts_stream_survives_restart(spark, tmp_path):
    # Log lines made up for the test.
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    os.makedirs(landing)
    files = [
        ['h1 - - [02/Mar/2024:10:00:01 -0400] "GET /a HTTP/1.0" 200 12', "garbage"],
        ['h2 - - [02/Mar/2024:10:00:02 -0400] "GET /b HTTP/1.0" 404 -', 'h1 - - [02/Mar/2024:10:00:03 -0400] "GET /a" 200 1'],
    ]
    seen = []
    for i, lines in enumerate(files):
        with open(os.path.join(landing, f"part-{i}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        seen += lines
        streaming.access_status_counts_stream(spark, landing, result, checkpoint).awaitTermination()
        got = {r.response_code: r.lines for r in streaming.read_latest(spark, result).collect()}
        batch = weblogs.access_status_counts(weblogs.parse_access_log(spark.createDataFrame([(v,) for v in seen],
                                                                                            "value string")))
        assert got == {r.response_code: r.lines for r in batch.collect()}


def test_arrival_files_ingested_exactly_once(spark, tmp_path):
    # Arrival files made up for the test.
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    row = {c: None for c in schemas.STAGED_ARRIVALS_WITH_SOURCE.names}
    months = []
    for m in range(1, 4):
        rows = [tuple(dict(row, cicid=float(i), i94mon=float(m), source_file=f"arr_{m:02d}").values())
                for i in range(5)]
        df = spark.createDataFrame(rows, schemas.STAGED_ARRIVALS_WITH_SOURCE)
        if m == 2:  # this month's file carries extra columns
            df = df.withColumn("validres", F.lit(1.0)).withColumn("delete_days", F.lit(2.0))
        df.coalesce(1).write.parquet(os.path.join(landing, f"month={m}"))
        months.append(m)
        streaming.ingest_arrival_files_stream(spark, landing, sink, checkpoint).awaitTermination()
        streaming.ingest_arrival_files_stream(spark, landing, sink, checkpoint).awaitTermination()
        got = streaming.read_ingested_arrivals(spark, sink)
        assert got.columns == schemas.STAGED_ARRIVALS_WITH_SOURCE.names
        counts = {r.source_file: r["count"] for r in got.groupBy("source_file").count().collect()}
        assert counts == {f"arr_{k:02d}": 5 for k in months}


def test_files_that_landed_together_are_ingested_in_one_batch(spark, tmp_path):
    # Arrival files made up for the test.
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    row = {c: None for c in schemas.STAGED_ARRIVALS_WITH_SOURCE.names}
    rows = [tuple(dict(row, cicid=float(i), source_file="arr").values()) for i in range(12)]
    spark.createDataFrame(rows, schemas.STAGED_ARRIVALS_WITH_SOURCE).repartition(6).write.parquet(landing)
    streaming.ingest_arrival_files_stream(spark, landing, sink, checkpoint).awaitTermination()
    assert sorted(r.cicid for r in streaming.read_ingested_arrivals(spark, sink).collect()) == [float(i) for i in range(12)]
    assert [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()] == ["0"]
    # A smaller bound still takes every file once.
    sink, checkpoint = str(tmp_path / "small-sink"), str(tmp_path / "small-checkpoint")
    streaming.ingest_arrival_files_stream(spark, landing, sink, checkpoint, bytes_per_batch=1).awaitTermination()
    assert streaming.read_ingested_arrivals(spark, sink).count() == 12
