"""Arrival delays predicted at take-off.

How much of its departure delay a flight makes up, or adds, depends mostly on that delay.
The model holds the median change by departure delay, and what a route and a carrier
usually differ from it by, drawn towards nothing where few flights say so.  Medians keep a
few days of chaos from spoiling the rest.  All tables of the model are small: they have a
row per delay step, route or carrier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import versioned
from tarmac.operators.joins import broadcast_if_small

FEATURES = ["origin", "dest", "carrier", "dep_delay"]
ROUTE = ["origin", "dest"]
# Flights that a step, route or carrier needs to count half.
HALF = 30


def delay_step(dep_delay: Column) -> Column:
    """Minutes for short delays, steps of about a tenth for long ones."""
    return F.when(dep_delay <= 30, dep_delay).otherwise(30 + F.round(10 * F.log(dep_delay / 30.0))).cast("int")


def _middle(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1000).cast("double")


def _drawn(value: Column) -> Column:
    """The median of ``value``, nearer to 0 the fewer flights there are."""
    n = F.count(F.lit(1))
    return _middle(value) * n / (n + HALF)


def learn_forecast(flights: DataFrame, model_dir: str) -> int:
    """Learn from ``flights`` (the features and arr_delay) and store the model as the next
    version at ``model_dir``.  Without flights the model is empty and predicts nothing."""
    spark = flights.sparkSession
    change = F.col("arr_delay") - F.col("dep_delay")
    overall = flights.agg(F.count(F.lit(1)).alias("flights"), _middle(change).alias("change"),
                          F.percentile_approx("arr_delay", 0.5, 10_000).alias("median")).where("flights > 0")
    steps = (flights.groupBy(delay_step(F.col("dep_delay")).alias("step"))
             .agg(_middle(change).alias("change"), F.count(F.lit(1)).alias("n")).crossJoin(
                 F.broadcast(overall.select(F.col("change").alias("usual"))))
             .select("step", ((F.col("change") * F.col("n") + F.col("usual") * HALF) / (F.col("n") + HALF)).alias("change")))

    def attempt() -> int:
        return versioned.commit(spark, model_dir, {"overall": overall, "steps": steps})

    versioned.until_committed(attempt)
    # Routes and carriers explain what is left of the change.
    stored = versioned.current(spark, model_dir)
    rest = _with_steps(flights, versioned.read(spark, model_dir, "steps", stored),
                       versioned.read(spark, model_dir, "overall", stored)).select(
        *FEATURES, (F.col("arr_delay") - F.greatest(F.lit(0.0), F.col("dep_delay") + F.col("_change"))).alias("rest"))
    return versioned.commit(spark, model_dir, {
        "routes": rest.groupBy(*ROUTE).agg(_drawn(F.col("rest")).alias("route_rest")),
        "carriers": rest.groupBy("carrier").agg(_drawn(F.col("rest")).alias("carrier_rest"))}, after=stored)


def _with_steps(flights: DataFrame, steps: DataFrame, overall: DataFrame) -> DataFrame:
    """``flights`` with ``_change``; no rows if the model has learned from none."""
    known = flights.crossJoin(F.broadcast(overall.select(F.col("change").alias("_usual"))))
    steps = steps.select(F.col("step").alias("_step"), F.col("change").alias("_own"))
    return (known.withColumn("_step", delay_step(F.col("dep_delay"))).join(F.broadcast(steps), "_step", "left")
            .withColumn("_change", F.coalesce("_own", "_usual")).drop("_step", "_own", "_usual"))


def predict_arrival(flights: DataFrame, model_dir: str) -> DataFrame:
    """``flights`` with ``predicted``, the minutes of arrival delay to expect.

    Only the features are read.  Airports and carriers that the model does not know are
    predicted from the departure delay alone.
    """
    spark = flights.sparkSession
    model = versioned.current(spark, model_dir)
    part = lambda name: versioned.read(spark, model_dir, name, model)
    rows = (_with_steps(flights, part("steps"), part("overall"))
            .join(broadcast_if_small(part("routes")), ROUTE, "left").join(broadcast_if_small(part("carriers")), "carrier", "left"))
    rest = (F.coalesce("route_rest", F.lit(0.0)) + F.coalesce("carrier_rest", F.lit(0.0))) / 2
    predicted = F.greatest(F.lit(0.0), F.greatest(F.lit(0.0), F.col("dep_delay") + F.col("_change")) + rest)
    return rows.withColumn("predicted", predicted).select(*flights.columns, "predicted")


def forecast_errors(spark: SparkSession, predictions: DataFrame, model_dir: str) -> DataFrame:
    """The mean absolute error of ``predictions``, beside that of always saying the median
    of the flights learned from: ``flights, mean_error, median_error``."""
    median = versioned.read(spark, model_dir, "overall").select("median")
    return predictions.crossJoin(F.broadcast(median)).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(F.abs(F.col("predicted") - F.col("arr_delay"))).alias("mean_error"),
        F.avg(F.abs(F.col("median") - F.col("arr_delay"))).alias("median_error"))
