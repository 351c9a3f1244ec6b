"""The arrival forecast: its error, what it may not look at, and unknown flights."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import forecast
from tarmac.plans import reports
from tarmac.plans.feed import feed_table


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_error_is_half_that_of_the_median(spark, tables, scratch):
    predictions = reports.arrival_delay_forecast(spark, tables, model_dir=scratch)
    errors = forecast.forecast_errors(spark, predictions, scratch).first()
    assert errors["flights"] > 1000 and errors["mean_error"] <= errors["median_error"] / 2
    assert predictions.where("predicted is null or isnan(predicted) or predicted > 1e9").isEmpty()


def test_arrivals_of_predicted_flights_are_not_read(spark, tables, scratch):
    feed = feed_table(spark, tables)
    parts = F.split("value", ",", -1)
    later = F.get(parts, 1) >= "2008-10-01"
    # Arrival delay and time are replaced by made-up ones.
    changed = F.concat_ws(",", F.slice(parts, 1, 8), F.lit("777"), F.lit("0001"), F.slice(parts, 11, 10_000))
    (feed.withColumn("value", F.when(later & (F.size(parts) >= 14), changed).otherwise(F.col("value")))
     .write.parquet(f"{scratch}/flight_lines.parquet"))
    key = ["feed_partition", "msg_offset", "predicted"]
    before = reports.arrival_delay_forecast(spark, tables).select(*key)
    after = reports.arrival_delay_forecast(spark, scratch).select(*key)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_unknown_airports_and_no_past(spark, scratch):
    columns = "origin string, dest string, carrier string, dep_delay bigint, arr_delay bigint"
    past = spark.createDataFrame([("A", "B", "X", d, max(0, d - 5)) for d in range(100)], columns)  # made up
    forecast.learn_forecast(past, f"{scratch}/model")
    new = spark.createDataFrame([("?", "?", "?", 50, 0), ("A", "B", "X", 10**15, 0)], columns)
    near, far = forecast.predict_arrival(new, f"{scratch}/model").orderBy("dep_delay").collect()
    assert abs(near["predicted"] - 45) < 3 and far["predicted"] < 2e15
    forecast.learn_forecast(past.limit(0), f"{scratch}/none")
    assert forecast.predict_arrival(new, f"{scratch}/none").isEmpty()
