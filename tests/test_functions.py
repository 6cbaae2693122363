"""Test column expressions against equivalent Python numeric and date calculations."""

import math
import struct
from datetime import date, timedelta

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from metricloom.functions import dates, numbers
from metricloom.functions.hashing import hash_bucket
from metricloom.functions.p_values import normal_p_value, student_p_value
from tests.support import at, make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


@pytest.mark.parametrize("buckets", [1, 7, 50])
def test_hash_bucket_matches_standard_xxh64(spark, buckets):
    ids = [*range(200), -1, 2**32, 2**63 - 1, -(2**63)]
    expected = [xxhash.xxh64_intdigest(struct.pack("<q", key)) % buckets for key in ids]
    assert (
        evaluate(spark, "id long", zip(ids), hash_bucket(F.col("id"), buckets))
        == expected
    )


def test_round_half_even_matches_numpy(spark):
    ratios = [
        numerator / denominator
        for numerator in range(-20, 80)
        for denominator in range(1, 81)
    ]
    rounded = evaluate(
        spark, "x double", zip(ratios), numbers.round_half_even(F.col("x"), 2)
    )
    assert rounded == list(np.round(ratios, 2))


def test_format_fixed_point_rounds_half_to_even_and_preserves_null(spark):
    formatted = numbers.format_fixed_point(F.col("x"), 0, "k")
    assert evaluate(spark, "x double", zip([0.5, 1.5, 2.5, None]), formatted) == [
        "0k",
        "2k",
        "2k",
        None,
    ]


def test_integer_divide_is_exact_for_large_longs(spark):
    quotient = numbers.integer_divide(F.col("n"), 100)
    assert evaluate(spark, "n long", [(2**62 + 99,)], quotient) == [(2**62 + 99) // 100]


def test_elapsed_days_counts_24_hour_periods_not_calendar_days(spark):
    time_ranges = [
        (at("2024-01-01 23:00"), at("2024-01-03 01:00")),
        (at("2024-01-01 00:00"), at("2024-01-01 23:59:59.999999")),
        (at("2024-03-09 02:30"), at("2024-03-10 02:30")),
    ]
    days = dates.elapsed_days(F.col("b"), F.col("a"))
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", time_ranges, days) == [
        1,
        0,
        1,
    ]


def test_time_buckets_and_watermark_timestamps_ignore_session_time_zone(spark):
    times = [
        at(text)
        for text in ["2022-03-13 02:44:59", "2022-11-06 01:30", "1969-12-31 23:59"]
    ]
    column = F.col("t")
    round_trip = dates.from_watermark_timestamp(dates.to_watermark_timestamp(column))
    assert evaluate(spark, "t timestamp_ntz", zip(times), round_trip) == times
    buckets = evaluate(spark, "t timestamp_ntz", zip(times), dates.time_bucket(column))
    assert buckets == [dates.floor_time(time) for time in times]
    labels = evaluate(
        spark, "t timestamp_ntz", zip(times), dates.format_time_of_day(column)
    )
    assert labels == ["02:44", "01:30", "23:59"]


def test_weekday_name_handles_all_days_and_null(spark):
    week = [date(2024, 1, 1) + timedelta(days=k) for k in range(7)]
    names = evaluate(
        spark, "d date", zip([*week, None]), dates.weekday_name(F.weekday("d"))
    )
    assert names == [*dates.WEEKDAYS, None]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        dates.DateRange(date(2024, 1, 2), date(2024, 1, 1))


def test_timestamp_ntz_literal_rejects_time_zone_aware_datetime():
    with pytest.raises(ValueError, match="without a time zone"):
        dates.timestamp_ntz_literal(at("2024-01-01 10:00+03:00"))


def test_normal_p_value_is_accurate_for_extreme_z_scores(spark):
    scores = [0.0, 0.3, -1.96, 8.0, 30.0]
    *p_values, null_result = evaluate(
        spark, "z double", zip([*scores, None]), normal_p_value(F.col("z"))
    )
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in scores]
    assert p_values == pytest.approx(expected, rel=1e-11, abs=0)
    assert null_result is None


def test_student_p_value_matches_closed_forms(spark):
    scores = [0.0, 0.5, -3.0, 200.0]
    cases = [(t, df) for df in (1.0, 2.0) for t in scores]
    p_values = evaluate(
        spark, "t double, df double", cases, student_p_value(F.col("t"), F.col("df"))
    )
    expected_one_dof = [1 - 2 * math.atan(abs(t)) / math.pi for t in scores]
    expected_two_dof = [1 - abs(t) / math.sqrt(2 + t * t) for t in scores]
    assert p_values == pytest.approx(
        expected_one_dof + expected_two_dof, rel=1e-9, abs=0
    )


@pytest.mark.parametrize("t", [1e-4, 0.1, 1 - 1e-12, 1.0, 2.0, 20.0])
def test_student_p_value_converges_to_normal_for_large_samples(spark, t):
    cases = [(t, df) for df in (1e6, 1e6 + 0.001, 1e9)]
    p_values = evaluate(
        spark, "t double, df double", cases, student_p_value(F.col("t"), F.col("df"))
    )
    # At these degrees of freedom, this normal approximation is accurate to about nine digits.
    expected = [
        math.erfc(math.sqrt((df - 0.5) * math.log1p(t * t / df) / 2)) for _, df in cases
    ]
    assert p_values[:2] == pytest.approx(expected[:2], rel=1e-7, abs=0)
    assert p_values[2] == pytest.approx(expected[2], rel=1e-6, abs=0)
