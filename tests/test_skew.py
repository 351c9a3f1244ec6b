"""Hot keys: a feed where one airport is the origin of a third of the
flights and one message arrives in as many copies as all other rows
together.  Results must stay exact.  The rows are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans.catalog import BATCH_JOBS, job_sql
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.fixture(scope="module")
def skewed_tables(spark):
    import tempfile
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = spark.read.parquet(f"{source}/flight_lines.parquet")
    n = feed.count()
    # Every third message now departs from the hub.
    hub = feed.withColumn("value", F.when(
        (F.col("msg_offset") % 3 == 0) & F.col("value").isNotNull(),
        F.regexp_replace("value", r"^([^,]*,[^,]*,[^,]*,)[^,]*", "$1HUB")).otherwise(F.col("value")))
    # One message copied as many times as there are other rows.
    copied = (hub.where(F.col("msg_offset") == 1)
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_copy"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hub.unionByName(copied).write.parquet(f"{out}/flight_lines.parquet")
    for table in ("trip_requests", "airport_names", "carrier_names"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("name", ["airport_traffic", "top_carriers_by_origin",
                                  "top_destinations_by_origin", "feed_quality",
                                  "best_itinerary_all", "ingest_flights"])
def test_exact_under_skew(spark, skewed_tables, name):
    got = BATCH_JOBS[name](spark, skewed_tables).toPandas()
    want = duck(skewed_tables).execute(job_sql(name)).df()
    assert_same_rows(got, want)
