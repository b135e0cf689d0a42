"""How likely a golden cross is to win: a model of past BUY signals.

Each signal starts from the win share of its regime (the sign of its z-score). A logistic
regression over further indicators then moves it from there. The share enters as a fixed
offset and the indicators' weights are shrunk, so few past signals change little.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions import safe_divide
from candlekit.operators.reports import BUY

INDICATORS = ["z", "averages_apart", "day_change", "volume_change"]
TRAIN, TEST = "train", "test"
LEAST_SHARE = 0.001  # keeps the log-odds of a regime that always or never won finite


def _relative(a: Column, b: Column) -> Column:
    """``a`` over ``b`` less one, within -1 and 1; 0 when unknown."""
    return F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), safe_divide(a, b) - 1)), F.lit(0.0))


def outcome_signals(gold: DataFrame, cutoff: Column, horizon: int = 24) -> DataFrame:
    """BUY signals with their indicators, which only read the signal's own and earlier candles.

    ``part`` is ``train`` for signals whose outcome was known before ``cutoff`` and ``test`` for
    those at or after it; the others are left out.
    """
    series = Window.partitionBy("symbol").orderBy("open_time")
    flag, z = F.col(f"is_profit_{horizon}h"), F.coalesce("z_score", F.lit(0.0))
    part = F.when(flag.isNotNull() & (F.col("_known") < cutoff), TRAIN).when(F.col("open_time") >= cutoff, TEST)
    return gold.select(
        "symbol", "open_time", "signal", flag, F.lead("open_time", horizon).over(series).alias("_known"),
        F.signum(z).cast("int").alias("regime"),
        z.alias("z"),
        _relative(F.col("ma7"), F.col("ma20")).alias("averages_apart"),
        _relative(F.col("close"), F.lag("close", 24).over(series)).alias("day_change"),
        _relative(F.col("volume"), F.avg("volume").over(series.rowsBetween(-24, -1))).alias("volume_change"),
    ).where(F.col("signal") == BUY).withColumn("part", part).where("part is not null").drop("signal", "_known")


def fit_outcomes(signals: DataFrame, horizon: int = 24, shrink: float = 0.1) -> PipelineModel | float | None:
    """Learn from the ``train`` signals. Where all of them ended alike, returns their win share
    instead of a model, and without any, None."""
    won = F.col(f"is_profit_{horizon}h").cast("double")
    train = signals.where(F.col("part") == TRAIN).withColumn("won", won)
    shares = {r.regime: r.share for r in train.groupBy("regime").agg(F.avg("won").alias("share")).collect()}
    if not shares or set(shares.values()) in ({0.0}, {1.0}):
        return next(iter(shares.values()), None)
    overall = train.agg(F.avg("won")).first()[0]
    cases = " ".join(
        f"WHEN {regime} THEN {min(max(share, LEAST_SHARE), 1 - LEAST_SHARE)!r}D" for regime, share in shares.items()
    )
    start = f"SELECT *, ln(share / (1 - share)) AS start FROM (SELECT *, CASE regime {cases} ELSE {overall!r}D END AS share FROM __THIS__)"
    return Pipeline(stages=[
        SQLTransformer(statement=start),
        VectorAssembler(inputCols=INDICATORS, outputCol="indicators"),
        GeneralizedLinearRegression(
            family="binomial", labelCol="won", featuresCol="indicators", offsetCol="start",
            regParam=shrink, predictionCol="win_probability",
        ),
    ]).fit(train)


def score_outcomes(signals: DataFrame, model: PipelineModel | float | None, horizon: int = 24) -> DataFrame:
    """Each signal with its ``win_probability``."""
    if isinstance(model, PipelineModel):
        scored = model.transform(signals)
    else:
        scored = signals.withColumn("win_probability", F.lit(model).cast("double"))
    return scored.select("symbol", "open_time", "part", f"is_profit_{horizon}h", "win_probability")


def log_losses(scored: DataFrame, horizon: int = 24) -> DataFrame:
    """Per part, the number of known outcomes, the mean log loss of the model's probabilities and
    that of giving every signal the win share of the ``train`` part."""
    won = F.col(f"is_profit_{horizon}h")
    share = scored.where(F.col("part") == TRAIN).select(F.avg(won.cast("double"))).scalar()

    def loss(p: Column) -> Column:
        right = F.when(won, p).otherwise(1 - p)
        return F.avg(-F.ln(F.greatest(right, F.lit(1e-15))))

    return scored.where(won.isNotNull()).groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), loss(F.col("win_probability")).alias("log_loss"), loss(share).alias("share_log_loss")
    )
