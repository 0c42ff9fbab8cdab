"""Paging arguments, dashboard rounding, display text and schema validation."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tests.rowcompare import duck_rows
from tripstack import jobs
from tripstack.functions import format_grouped, round_half_even_2
from tripstack.sources.tables import TripSchemaError, validate_trip_schema


@pytest.fixture(scope="module")
def hourly(spark, sf001):
    return jobs.hourly_demand(spark, sf001).cache()


@pytest.mark.parametrize(
    "skip, limit, hours",
    [
        (0, 10, list(range(10))),
        (20, 10, [20, 21, 22, 23]),
        (0, 0, []),
        (24, 10, []),
        (0, -1, list(range(24))),
        (-3, 2, [0, 1]),
    ],
)
def test_hourly_pages(hourly, skip, limit, hours):
    from tripstack.operators.reports import page

    assert [r.pickup_hour for r in page(hourly, skip, limit).collect()] == hours


def test_consecutive_pages_rebuild_the_mart(spark, sf001):
    from tripstack.operators.reports import page

    mart = jobs.zone_performance(spark, sf001).cache()
    whole = [tuple(r) for r in mart.collect()]
    pages = []
    for skip in range(0, len(whole) + 10, 10):
        pages += [tuple(r) for r in page(mart, skip, 10).collect()]
    assert pages == whole


def test_dashboard_rounding(spark):
    df = spark.createDataFrame([(10.125,), (1.015,), (8.345,)], "x double")
    assert [r[0] for r in df.select(round_half_even_2("x")).collect()] == [10.12, 1.01, 8.35]


def test_grouped_display_text(spark):
    df = spark.createDataFrame([(26640.98, 5821), (-1234.5, 0), (7.0, 1234567)], "r double, n bigint")
    got = [tuple(r) for r in df.select(format_grouped("r", 2), format_grouped("n", 0)).collect()]
    assert got == [("26 640.98", "5 821"), ("-1 234.50", "0"), ("7.00", "1 234 567")]


def test_schema_validation_accepts_the_trip_files(spark, sf001):
    rows = jobs.validate_trip_schema(spark, sf001).collect()
    assert len(rows) == 8 and all(r.accepted for r in rows)


def test_schema_validation_stops_a_bad_load(spark):
    bad = T.StructType([T.StructField("fare_amount", T.StringType())])
    rows = {r.column_name: r for r in validate_trip_schema(spark, bad).collect()}
    assert rows["fare_amount"].found_type == "string" and not rows["fare_amount"].accepted
    assert rows["trip_distance"].found_type is None
    with pytest.raises(TripSchemaError):
        validate_trip_schema(spark, bad, fail=True)


def test_top_zones_display_matches_top_zones(spark, sf001):
    top = jobs.top_revenue_zones(spark, sf001).collect()
    shown = jobs.top_zones_display(spark, sf001).collect()
    assert [r.pickup_zone for r in top] == [r.pickup_zone for r in shown]
    assert shown[0].revenue_text.replace(" ", "") == f"{top[0].total_revenue:.2f}"


def test_word_count_keeps_case_and_punctuation(spark):
    # Documents made up for the test.
    docs = spark.createDataFrame([("Word word, WORD\tword\n\nword ",), (None,), ("a\u000bb\u000cc",)], "text string")
    from tripstack.operators.text import word_count

    got = {r.word: r["count"] for r in word_count(docs).collect()}
    assert got == {"Word": 1, "word,": 1, "WORD": 1, "word": 2, "a": 1, "b": 1, "c": 1}


def test_word_count_equals_brute_force(spark, sf001):
    import collections
    import re

    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    expected = collections.Counter(
        tok for t in texts if t is not None for tok in re.split("[ \t\n\r\f\v]+", t) if tok
    )
    got = {r.word: r["count"] for r in jobs.word_count(spark, sf001).collect()}
    assert got == dict(expected)


def test_preview_shows_landed_rows_with_their_dates(spark, sf001):
    rows = jobs.ingest_preview(spark, sf001).collect()
    stored = {r.trip_id: r for r in jobs.trips_of(spark, sf001).collect()}
    assert len(rows) == 10
    for r in rows:
        time = r.tpep_pickup_datetime
        assert (r.year, r.month, r.day) == ((time.year, time.month, time.day) if time else (None, None, None))
        assert r.fare_amount == stored[r.trip_id].fare_amount


def test_approximate_feed_latency_is_near_the_exact_one(spark, sf01):
    _, exact = duck_rows(sf01, """
        SELECT vendor_id, list_sort(list((epoch_us(received_at) - epoch_us(sent_at)) / 1e6)) FROM trip_feed GROUP BY vendor_id
    """)
    got = {r[0]: r[2:] for r in jobs.approx_feed_latency(spark, sf01).collect()}
    assert got.keys() == {vendor for vendor, _ in exact}
    for vendor, delays in exact:
        for value, share in zip(got[vendor], (0.5, 0.99)):
            at = share * len(delays)
            low, high = delays[max(0, int(at - 0.01 * len(delays)) - 2)], delays[min(len(delays) - 1, int(at + 0.01 * len(delays)) + 2)]
            assert low <= value <= high
