"""Forecast whether a ticker rises by the next session's close, from what is known at a session's close."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.operators.dims import row_bound, small_side
from tickerpulse.operators.sessions import numbered_days

FEATURES = ("mood", "attention", "last_ret", "mood_change")
#: Weight of the ridge penalty on scaled features: with few sessions to learn from, forecasts stay near the average.
PENALTY = 0.05


def session_features(sessions: DataFrame, returns: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Rows whose next return is known, with ``up``, the date it was known on (``known``), and features.

    Features are the session's sentiment, its change since the ticker's last session with posts, the number of posts
    on a log scale, and the return up to the session's own close. ``returns`` has each bar's return up to the next close.
    """
    days = small_side(numbered_days(trading_days).select("trade_date", F.col("next_date").alias("known")), row_bound(trading_days))
    past = returns.join(days, "trade_date").select("ticker", F.col("known").alias("trade_date"), F.col("next_ret").alias("last_ret"))
    before = F.lag("compound").over(Window.partitionBy("ticker").orderBy("trade_date"))
    return (sessions.withColumn("mood_change", F.coalesce(F.col("compound") - before, F.lit(0.0)))
            .where("next_ret is not null").join(days, "trade_date").join(past, ["ticker", "trade_date"], "left")
            .select("ticker", "trade_date", "known", (F.col("next_ret") > 0).alias("up"), F.col("compound").alias("mood"),
                    F.log1p("posts").alias("attention"), F.coalesce("last_ret", F.lit(0.0)).alias("last_ret"), "mood_change"))


def learn_direction(rows: DataFrame, split, path: str) -> str | None:
    """Learn from the rows whose return was known before the date ``split``, and save the model in the new folder ``path``.

    Returns ``path``, or None without rows of both kinds: then there is nothing to tell apart, and no model.
    """
    known = rows.where(F.col("known") < F.lit(split).cast("date")).withColumn("label", F.col("up").cast("double"))
    if known.select("up").distinct().count() < 2:
        return None
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
             StandardScaler(withMean=True, inputCol="raw", outputCol="features"), LogisticRegression(regParam=PENALTY)]
    Pipeline(stages=steps).fit(known).save(path)
    return path


def forecast_direction(rows: DataFrame, path: str | None) -> DataFrame:
    """``ticker, trade_date, up, p_up`` by the saved model; without one, every chance is 0.5."""
    if path is None:
        return rows.select("ticker", "trade_date", "up", F.lit(0.5).alias("p_up"))
    chance = vector_to_array(F.col("probability"))[1]
    least = 1e-9
    return (PipelineModel.load(path).transform(rows)
            .select("ticker", "trade_date", "up", F.greatest(F.lit(least), F.least(F.lit(1 - least), chance)).alias("p_up")))
