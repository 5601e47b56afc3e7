"""Document quality from text statistics: a Gaussian-kernel ridge score with isotonic calibration.

Random Fourier features turn the kernel into a plain linear model, whose
normal equations are sums over rows.  Each task adds up its rows, and the
driver solves one small system whatever the number of labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.llm.text_stats import STATISTICS, statistics

FEATURES = 256
KERNEL_WIDTH = 0.3
RIDGE = 1.0
#: Tasks that add up the labelled rows, each sending one table of FEATURES squared numbers.
_SUMMING_TASKS = 24
_BINS = 2000


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features; the directions are the same for every model."""
        random = np.random.default_rng(7)
        turns = random.normal(size=(len(STATISTICS), FEATURES)) * KERNEL_WIDTH
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        return np.concatenate([np.cos(scaled @ turns + phases) * (2 / FEATURES) ** 0.5, np.ones((len(stats), 1))], axis=1)

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """From 0 to 1.  A hundredth comes from the raw score and keeps order where the calibration is flat."""
        raw = self.raw_score(stats)
        return 0.99 * np.interp(raw, self.raw, self.calibrated) + 0.01 * (raw + 0.5) / 2


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().astype(float).reshape(-1, len(STATISTICS))


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows with ``stats``, ``label`` (0 or 1) and ``calibrates``.

    The rows that calibrate take no part in the ridge fit.  Null labels are
    left out.  Without any row every score is near a half, and without rows to
    calibrate the raw score is used as it is.
    """
    rows = labelled.where("label IS NOT NULL AND stats IS NOT NULL")
    fitting = rows.where("NOT calibrates")
    places = range(len(STATISTICS))
    sums = fitting.agg(*[f(F.col("stats")[i].cast("double")) for f in (F.avg, F.stddev_pop) for i in places]).first()
    known = sums[0] is not None
    mean, spread = np.array(sums if known else [0.0] * 2 * len(STATISTICS), float).reshape(2, -1)
    size = FEATURES + 1
    model = QualityModel(mean, spread + 1e-6, np.zeros(size), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            inputs = model.features(_table(batch))
            total += inputs.T @ np.column_stack([inputs, batch["label"].to_numpy().astype(float) - 0.5])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = fitting.select("stats", F.col("label").cast("int").alias("label")).coalesce(_SUMMING_TASKS).mapInArrow(equations, "total binary")
    total = np.zeros((size, size + 1))
    for part in parts.toLocalIterator():
        total += np.frombuffer(part["total"]).reshape(total.shape)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(size), total[:, -1])
    model.weights[-1] += 0.5
    bins = (
        _scored(rows.where("calibrates"), model.raw_score, ["label"])
        .groupBy(F.floor((F.col("score") + 0.5) / 2 * _BINS).alias("bin"))
        .agg(F.avg("score"), F.count("*"), F.sum(F.col("label").cast("double"))).orderBy("bin").collect()
    )
    if bins:
        model.raw, model.calibrated = isotonic(*np.array([row[1:] for row in bins], float).T)
    return model


def isotonic(raw: np.ndarray, count: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps nearest to the share of positives at each raw score, by pooling neighbours that fall.

    Returns where each step begins and ends and its height.
    """
    steps: list[list[float]] = []
    for at, n, hits in zip(raw, count, positive):
        steps.append([at, at, n, hits])
        while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
            _, end, n, hits = steps.pop()
            steps[-1][1:] = [end, steps[-1][2] + n, steps[-1][3] + hits]
    places = np.array([place for start, end, _, _ in steps for place in (start, end)])
    return places, np.repeat([hits / n for _, _, n, hits in steps], 2)


def _scored(rows: DataFrame, score, keep: list[str]) -> DataFrame:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(score(_table(batch)))], [*keep, "score"])

    fields = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep)
    return rows.select(*keep, "stats").mapInArrow(scored, f"{fields}, score double")


def quality_scores(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``stats`` (see :func:`tern.llm.text_stats.with_statistics`).

    ``labels`` has ``doc_id``, ``label`` and ``calibrates``; it only trains the model.
    """
    model = fit(stats.join(labels.select("doc_id", "label", "calibrates"), "doc_id"))
    return _scored(stats, model.score, ["doc_id"])


def accepted(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """``docs`` whose text scores ``least`` or more, all columns kept; the texts are scored where they are read."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = np.stack([statistics((text.as_py() or "").encode()) for text in batch["text"]]).astype(np.float32)
                batch = batch.filter(pa.array(model.score(stats.astype(float)) >= least))
            yield batch

    return docs.mapInArrow(good, docs.schema)
