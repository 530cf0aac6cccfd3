from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from claimsflow.functions import dates, parsing
from claimsflow.functions.masking import mask_default, mask_partial
from claimsflow.functions.text import normalized_name, row_hash
from claimsflow.session import setting, create_small_df
from tests.builders import utc
from tests.comparison import collect_records, collect_sorted_tuples


def evaluate(spark, column_fn, inputs, dtype="string"):
    df = create_small_df(
        spark, [{"value": value} for value in inputs], f"value {dtype}"
    )
    results = collect_records(df.select(column_fn("value").alias("result")))
    return {value: row["result"] for value, row in zip(inputs, results)}


def test_parses_all_four_date_formats_as_utc(spark):
    day = datetime(2025, 3, 7)
    expected = {
        "2025-03-07": day,
        "03/07/2025": day,
        "07-Mar-2025": day,
        "07-MAR-2025": day,
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "02/29/2024": datetime(2024, 2, 29),
    }
    assert evaluate(spark, parsing.parse_fill_date, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unsupported_formats_and_invalid_dates_parse_to_null(spark, ansi):
    texts = ["n/a", "3/7/2025", "20250307", "2025", "2025-03-07\n", None]
    texts += ["2025-02-30", "0000-01-01"]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert evaluate(spark, parsing.parse_fill_date, texts) == dict.fromkeys(texts)


def test_parse_iso_time_requires_exact_format(spark):
    texts = [
        "2025-03-07",
        "2025-03-07T24:00:00",
        "2025-03-07T10:00:00Z",
        "2025-03-07 10:00:00",
    ]
    assert evaluate(spark, parsing.parse_iso_time, texts) == dict.fromkeys(texts)


def test_parse_integer(spark):
    expected = {
        " -7 ": -7,
        "+07": 7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "3.0": None,
    }
    assert evaluate(spark, parsing.parse_integer, expected) == expected


def test_parse_magnitude_returns_absolute_value(spark):
    expected = {
        "-30": 30,
        "90": 90,
        "0": 0,
        "-2147483648": None,
        "--3": None,
        None: None,
    }
    assert evaluate(spark, parsing.parse_magnitude, expected) == expected


def test_parse_money(spark):
    expected = {
        "17.385": Decimal("17.39"),
        "-0.005": Decimal("-0.01"),
        " .5 ": Decimal("0.50"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "$18.40", "1,204.55", "1e3", "9" * 50]),
    }
    assert evaluate(spark, parsing.parse_money, expected) == expected


def test_parse_flag(spark):
    expected = {" TRUE ": True, "False": False, "yes": None, "1": None}
    assert evaluate(spark, parsing.parse_flag, expected) == expected


def test_calendar_fields_use_utc(spark):
    timestamps = [utc("2025-01-01T00:00:00"), utc("1969-12-31T23:59:59.5"), None]
    days, month_keys, date_keys = (
        list(evaluate(spark, date_fn, timestamps, "timestamp").values())
        for date_fn in (dates.utc_day, dates.month_key, dates.date_key)
    )
    assert days == [date(2025, 1, 1), date(1969, 12, 31), None]
    assert month_keys == [202501, 196912, 0]
    assert date_keys == [20250101, 19691231, None]


def test_timestamp_round_trip_preserves_microseconds():
    timestamp = utc("1900-01-01T00:00:00.000001")
    assert dates.from_micros(dates.to_micros(timestamp)) == timestamp


def test_mask_partial_hides_value_length(spark):
    expected = {"Al": "AXXXXXXX", "𝛃artholomew": "𝛃XXXXXXX", "": "XXXXXXX", None: None}
    assert evaluate(spark, mask_partial, expected) == expected


def test_mask_partial_omits_suffix_for_short_values(spark):
    expected = {"1234567": "1-67", "123": "1-"}
    assert evaluate(spark, lambda c: mask_partial(c, 1, "-", 2), expected) == expected


def test_mask_default_replaces_non_null_dates_with_constant(spark):
    expected = {date(1980, 2, 29): date(1900, 1, 1), None: None}
    assert evaluate(spark, mask_default, expected, "date") == expected


def test_normalized_name_lowercases_and_trims(spark):
    expected = {" ÉL  Dorado ": "él  dorado", "  ": None}
    assert evaluate(spark, normalized_name, expected) == expected


def test_row_hash_is_sha256_of_non_null_values(spark):
    df = create_small_df(
        spark, [{"a": "PLAN1", "b": "OH"}, {"b": "OH"}], "a string, b string"
    )
    expected = sorted((sha256(text).hexdigest(),) for text in (b"PLAN1||OH", b"OH"))
    assert collect_sorted_tuples(df.select(row_hash(["a", "b"]))) == expected
