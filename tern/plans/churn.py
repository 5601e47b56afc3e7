"""Which listeners are likely to downgrade next, learnt from what earlier months were followed by."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.functions import epoch_day
from tern.plans.clickstream import DOWNGRADE_PAGE, GUEST_USER, SONG_PAGE
from tern.sources.sinks import write_parquet

#: Pages whose visits in a month tell how a listener gets on with the service.
SIGNAL_PAGES = (SONG_PAGE, "Thumbs Up", "Thumbs Down", "Roll Advert", "Error")
_SIGNALS = [f"signal_{i}" for i in range(len(SIGNAL_PAGES))]


def monthly_signals(log: DataFrame) -> DataFrame:
    """Per signed-in user and month (its first day, in UTC): ``songs``, ``downgraded`` and the model's features.

    A feature is ln(1 + n) of a page's n visits.
    """
    def visits(page: str):
        return F.count_if(F.col("page").eqNullSafe(page))

    month = F.trunc(epoch_day("ts"), "month").alias("month")
    return log.where(F.col("userId") != GUEST_USER).groupBy("userId", month).agg(
        visits(SONG_PAGE).alias("songs"), (visits(DOWNGRADE_PAGE) > 0).alias("downgraded"),
        *[F.log1p(visits(page)).alias(name) for name, page in zip(_SIGNALS, SIGNAL_PAGES)],
    )


def train(examples: DataFrame, label: str = "label") -> LogisticRegressionModel | None:
    """The logistic regression with the least summed loss plus half the squared weights; None without examples.

    If all labels are equal, the model gives that label as the probability.
    """
    users = examples.count()
    if not users:
        return None
    # Spark averages the loss over the rows, so the penalty is averaged too.
    regression = LogisticRegression(labelCol=label, regParam=1 / users, standardization=False, tol=1e-14, maxIter=1000, family="binomial")
    return regression.fit(VectorAssembler(inputCols=_SIGNALS, outputCol="features").transform(examples))


def downgrade_risk(log: DataFrame, learn_from: str, current: str, root: str) -> DataFrame:
    """``userId, songs, risk`` for each listener of the month ``current`` (given by its first day, like ``learn_from``).

    The model learns from the listeners of ``learn_from`` who of them downgraded
    in ``current``.  It is stored as ``model`` under ``root`` for later scoring.  ``risk`` is NULL if there was nobody to learn from.
    """
    months = F.col("month").isin(F.lit(learn_from).cast("date"), F.lit(current).cast("date"))
    write_parquet(monthly_signals(log).where(months), f"{root}/signals")
    signals = log.sparkSession.read.parquet(f"{root}/signals")
    now = signals.where(F.col("month") == F.lit(current).cast("date"))
    followed = now.select("userId", F.col("downgraded").cast("double").alias("label"))
    past = signals.where(F.col("month") == F.lit(learn_from).cast("date")).join(followed, "userId", "left")
    model = train(past.fillna(0.0, ["label"]))
    if model is None:
        return now.select("userId", "songs", F.lit(None).cast("double").alias("risk"))
    model.write().save(f"{root}/model")
    return score(now, LogisticRegressionModel.load(f"{root}/model"))


def score(signals: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``userId, songs, risk`` for rows of :func:`monthly_signals`."""
    scored = model.transform(VectorAssembler(inputCols=_SIGNALS, outputCol="features").transform(signals))
    return scored.select("userId", "songs", vector_to_array("probability")[1].alias("risk"))
