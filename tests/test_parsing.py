"""Tests for column expressions, using synthetic input."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from riskweave.functions import clock, parsing, text


def assert_parses(spark, expression, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", expression("value")).collect()) == cases


def test_strip_removes_unicode_whitespace_and_keeps_leading_zeros(spark):
    assert_parses(
        spark,
        text.strip,
        {
            "\t007": "007",
            "\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b",
            " ": None,
            "": None,
            None: None,
        },
    )


def test_parse_amount(spark):
    valid = {
        "₹1,23,456.50": 123456.5,
        " 500 ": 500.0,
        "2.5E+05": 250000.0,
        "₹ -4": -4.0,
        "+.5": 0.5,
        "5.": 5.0,
    }
    invalid = dict.fromkeys(
        [
            "",
            "abc",
            "nan",
            "inf",
            "12d",
            "1f",
            "0x10",
            "1e999",
            "1.2.3",
            "1 000",
            "१२",
            ".",
            None,
        ]
    )
    assert_parses(spark, parsing.parse_amount, valid | invalid)


def test_parse_number_rejects_currency_formatting(spark):
    assert_parses(
        spark, parsing.parse_number, {"1,000": None, "₹5": None, " 1000 ": 1000.0}
    )


def test_malformed_amounts_are_distinguished_from_missing_values(spark):
    valid_or_missing = [None, "", " ", "NaN", "₹", "1,000"]
    malformed = ["inf", "12d", "1.200.50", "--"]
    assert_parses(
        spark,
        parsing.is_junk_amount,
        dict.fromkeys(valid_or_missing, False) | dict.fromkeys(malformed, True),
    )


def test_parse_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 07/23/2025 17:42:42\t": datetime(2025, 7, 23, 17, 42, 42),
        "07/23/2025T00:00:01.5": datetime(2025, 7, 23, 0, 0, 1, 500_000),
        "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
    }
    invalid = [
        "2025-02-29",
        "2025",
        "2025-1-1",
        "23/07/2025",
        "2025-08-04+05:30",
        "2025-01-01 12:00",
        "0000-01-01",
        None,
    ]
    invalid += [
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "2025-01-01 00:00:00.1234567",
        "2025-01-01 00:00:00Z",
    ]
    assert_parses(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 12, 31),
    ]
    epoch_micros = {
        time: (time - datetime(1970, 1, 1)) // datetime.resolution for time in times
    }
    assert_parses(spark, clock.micros, epoch_micros, "timestamp_ntz")
    assert_parses(
        spark, clock.hour_of, {times[0]: datetime(2024, 3, 10, 2)}, "timestamp_ntz"
    )


def test_pseudonym_is_sha256_of_stripped_id(spark):
    assert_parses(
        spark, text.pseudonym, {" 007\t": hashlib.sha256(b"007").hexdigest(), " ": None}
    )


def test_serial_ids_are_zero_padded_and_never_truncated(spark):
    assert_parses(
        spark,
        lambda number: text.serial_id("CUST", number),
        {3: "CUST_000003", 1234567: "CUST_1234567"},
        "bigint",
    )


@pytest.mark.parametrize(
    "written, name", [(" FD Amount ", "fd_amount"), ("A/C No.", "ac_no"), ("(₹)", "")]
)
def test_name_normalization_is_consistent_for_column_names_and_values(
    spark, written, name
):
    assert text.standard_name(written) == name
    assert_parses(
        spark,
        lambda column: text.standard_name_of(col(column)),
        {written: name or None},
    )
