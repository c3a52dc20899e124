"""Tests for the row-level column functions."""

import math
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendrisk.config import Settings, validate_threshold
from spendrisk.functions import finance, formatting, parsing, scoring
from tests.sample_tables import EDGE_CASE_DATES, EDGE_CASE_AMOUNTS

batch_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values, dtype=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(values, dtype)})).coalesce(1)
    return df.select(column_fn("x")).toArrow().column(0).to_pylist()


def reference_parse_number(text: str | None) -> str | None:
    number = (text or "").replace("$", "").strip(" ")
    well_formed = re.fullmatch(
        r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", number
    )
    return number if well_formed and math.isfinite(float(number)) else None


def reference_parse_cents(text: str | None) -> int | None:
    number = reference_parse_number(text)
    if number is None:
        return None
    return (
        int((Decimal(number) * 100).to_integral_value(ROUND_HALF_UP))
        if float(number)
        else 0
    )


@batch_settings
@given(st.lists(st.text("$$0011599..-+eE ,d", max_size=9), min_size=200, max_size=200))
def test_money_parsing_matches_reference_implementation(spark, texts):
    extremes = ["1.005", "-0.125", "1e-999999999", "0e99", "1e0002", "0" * 50 + "1"]
    extremes += ["1e16", "-1e300", "$99999999999999999999.99", "9.9e33"]
    texts = [*texts, *EDGE_CASE_AMOUNTS, *extremes]
    numbers = [reference_parse_number(text) for text in texts]
    assert apply(spark, parsing.parse_money, texts) == [n and float(n) for n in numbers]
    cents = {text: reference_parse_cents(text) for text in texts}
    dollars = [c and c / 100 for c in cents.values()]
    assert apply(spark, parsing.parse_amount, list(cents)) == dollars
    in_range = {text: c for text, c in cents.items() if abs(c or 0) < 10**36}
    assert apply(spark, parsing.parse_cents, list(in_range)) == list(in_range.values())


def test_parse_cents_raises_on_overflow(spark):
    with pytest.raises(Exception, match="the amount 1.0E40 is too large"):
        apply(spark, parsing.parse_cents, ["1e40"])


def test_iso_timestamps_are_converted_to_utc(spark):
    valid = {
        "2024-02-29": "2024-02-29 00:00:00",
        "2023-01-01 02:03": "2023-01-01 02:03:00",
        "2023-01-01T02:03-00:30": "2023-01-01 02:33:00",
        "2023-01-01T02:00:00.250+05:30": "2022-12-31 20:30:00.25",
        "9999-12-31T23:59:59.999999Z": "9999-12-31 23:59:59.999999",
    }
    invalid = [
        None,
        "",
        "2023-02-30",
        "2023-1-1",
        "2023-01-01Z",
        "2023-01-01T02",
        "2023-01-01 ",
    ]
    invalid += [
        "2023-01-01T24:00",
        "2023-01-01T02:00:00.1234567",
        "2023-01-01T02:00+24:00",
    ]
    invalid += [
        "2023-01-01T23:59:60",
        "9999-12-31T23:00-08:00",
        "0001-01-01T00:00+00:01",
    ]
    texts = [*valid, *invalid]
    actual = apply(
        spark, lambda column: parsing.parse_iso_time(column).cast("string"), texts
    )
    assert actual == [valid.get(text) for text in texts]


def test_iso_parsing_handles_extreme_offsets_and_boundary_years(spark):
    # All inputs, including the malformed ones, are synthetic.
    valid = {
        "2023-01-02T00:00+23:59": "2023-01-01 00:01:00",
        "2023-01-01 00:00:01-23:59": "2023-01-01 23:59:01",
        "2023-01-01T02:03-00:00": "2023-01-01 02:03:00",
        "2023-01-01T02:03Z": "2023-01-01 02:03:00",
        "0000-12-31T23:00-08:00": "0001-01-01 07:00:00",
        "0001-01-01": "0001-01-01 00:00:00",
        "0002-01-01T00:00+23:59": "0001-12-31 00:01:00",
        "9998-12-31T23:59-23:59": "9999-01-01 23:58:00",
    }
    invalid = [
        None,
        "",
        "Z",
        "+05:30",
        "0000-12-31",
        "2023-01-01+05:30",
        "not a moment-ab:cd",
    ]
    invalid += [
        "2023-02-30T10:00+01:00",
        "2023-01-01T02:00+05:60",
        "2023-01-01T02:00Z+05:30",
    ]
    texts = [*valid, *invalid] * 2
    actual = apply(
        spark, lambda column: parsing.parse_iso_time(column).cast("string"), texts
    )
    assert actual == [valid.get(text) for text in texts]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    actual = apply(spark, parsing.parse_time, ["2024-02-29 23:59:59", *EDGE_CASE_DATES])
    assert actual == [
        datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        *[None] * len(EDGE_CASE_DATES),
    ]


def test_parses_category_codes_and_integers(spark):
    raw_codes = ["0742", " 7 ", "-1", "1.0", "1234567890", ""]
    codes = apply(spark, parsing.parse_category_code, raw_codes)
    assert codes == [742, 7, None, None, None, None]
    texts = ["9223372036854775807", "5411.0", "5411.5", "x", None]
    numbers = apply(spark, lambda x: parsing.parse_integer(x, "bigint"), texts)
    assert numbers == [2**63 - 1, 5411, None, None, None]


@batch_settings
@given(st.lists(st.integers(-2_000_000, 2_000_000), min_size=200, max_size=200))
def test_formatting_rounds_stored_value_half_to_even(spark, thousandths):
    values = [n / 1000 for n in thousandths]
    values += [
        0.005,
        -0.005,
        0.015,
        0.125,
        2.675,
        0.5,
        1.5,
        2.5,
        -0.5,
        1234567.5,
        0.0049,
        1e-7,
    ]
    formatted = apply(spark, formatting.format_dollars, values, pa.float64())
    assert formatted == [f"${round(value):,}" for value in values]
    formatted = apply(
        spark, lambda x: formatting.format_coordinates(x, x), values, pa.float64()
    )
    assert formatted == [f"{value:.2f}, {value:.2f}" for value in values]


def test_age_risk_grows_below_thirty_and_faster_above_sixty(spark):
    ages = [18, 30, 60, 70, None, -(2**31)]
    assert apply(spark, finance.age_risk_factor, ages, pa.int32()) == [
        12,
        0,
        0,
        15,
        0,
        30 + 2**31,
    ]


def test_log_scaled_returns_zero_outside_domain(spark):
    values = [-2, -1, -0.5, 0, None, math.inf, math.nan]
    actual = apply(spark, finance.log_scaled, values, pa.float64())
    assert actual == pytest.approx([0, 0, math.log(0.5), 0, 0, 0, 0])


def test_final_scores_are_clipped_and_rounded_half_to_even(spark):
    scores = [0, 12.5, 12.500000000001, 13.5, 99, None]
    assert apply(spark, scoring.final_score, scores, pa.float64()) == [
        5,
        12,
        12,
        14,
        95,
        None,
    ]


def test_decisions_and_risk_bands_at_boundaries(spark):
    scores = [39, 40, 69, 70, None]
    bands = apply(spark, scoring.risk_band, scores, pa.int32())
    assert bands == ["LOW", "MEDIUM", "MEDIUM", "HIGH", None]
    decisions = apply(spark, lambda x: scoring.decision(x, 69), scores, pa.int32())
    assert decisions == ["ACCEPT", "ACCEPT", "REJECT", "REJECT", None]


@pytest.mark.parametrize("threshold", [-1, 101, 70.0, "70", True, None])
def test_threshold_must_be_integer_in_range(threshold):
    with pytest.raises(ValueError, match="integer from 0 to 100"):
        validate_threshold(threshold)


@pytest.mark.parametrize(
    "choice", [{"test_fraction": 1}, {"n_trees": 0}, {"sample_size": 1}]
)
def test_invalid_settings_are_rejected(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        Settings(**choice)
