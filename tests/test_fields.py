"""Field rules on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions import (
    digits_or_zero,
    iso_date_strict,
    strip_ascii,
    us_date_strict,
    weekday_label,
)
from tarmac.functions.labels import ISO_WEEKDAY_LABELS


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [row[0] for row in df.select(expr(F.col("v"))).collect()]


def test_digits_or_zero(spark):
    values = ["7", "0548", "548", "-5", "+7", "7.00", " 7", "7 ", "", None, "NA",
              "9223372036854775807", "9223372036854775808", "99999999999999999999",
              "4\r", "٣", "00000000000000000000012"]
    expected = [7, 548, 548, 0, 0, 0, 0, 0, 0, 0, 0,
                9223372036854775807, 0, 0, 0, 0, 12]
    assert _one_column(spark, values, digits_or_zero) == expected


def test_strip_ascii_keeps_case_and_no_break_space(spark):
    values = [" BOS ", "\tord\t", "JFK ", " \r\n\x0b\x0cSEA", "", None]
    expected = ["BOS", "ord", "JFK ", "SEA", "", None]
    assert _one_column(spark, values, strip_ascii) == expected


def test_iso_date_strict(spark):
    values = ["2008-04-03", "2008/04/03", "2008-4-3", "2008-02-30", " 2008-04-03",
              "2008-04-03\r", "", None, "2008-02-29"]
    expected = [dt.date(2008, 4, 3), None, None, None, None, None, None, None,
                dt.date(2008, 2, 29)]
    assert _one_column(spark, values, iso_date_strict) == expected


def test_us_date_strict(spark):
    values = ["4/3/2008", "04/03/2008", " 12/19/2008 ", "2/30/2008", "2008-04-03",
              "4/3/08", "", None, "13/1/2008", "1/1/20080"]
    expected = [dt.date(2008, 4, 3), dt.date(2008, 4, 3), dt.date(2008, 12, 19), None,
                None, None, None, None, None, None]
    assert _one_column(spark, values, us_date_strict) == expected


def test_weekday_labels(spark):
    df = spark.createDataFrame([(i,) for i in (0, 1, 4, 7, 8, 9)], "c long")
    default = [r[0] for r in df.select(weekday_label(F.col("c"))).collect()]
    iso = [r[0] for r in df.select(weekday_label(F.col("c"), ISO_WEEKDAY_LABELS)).collect()]
    assert default == ["INV", "SUN", "WED", "SAT", "INV", "INV"]
    assert iso == ["INV", "MON", "THU", "SUN", "INV", "INV"]


def test_kafka_rows_map_onto_the_feed(spark):
    import datetime as dt

    from tarmac.operators import decode
    from tarmac.sources.feed import feed_from_kafka

    # Rows shaped like Spark's Kafka source; the record is made up.
    line = ",2008-04-03,101,BOS,ATL,,DL,,20,,0556,10,,4"
    kafka = spark.createDataFrame(
        [(None, bytearray(line.encode()), "flights", 3, 42, dt.datetime(2026, 11, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    flights = decode.flights(feed_from_kafka(kafka)).collect()
    assert [(r.feed_partition, r.msg_offset, r.origin, r.arr_delay) for r in flights] == [
        (3, 42, "BOS", 20)]
