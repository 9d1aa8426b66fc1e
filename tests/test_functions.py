import itertools
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from stockstrata.functions import file_names, numbers, stock_rules, times
from tests.rows import make_df


def evaluate(spark, data_type, inputs, *columns):
    """Evaluate ``columns`` with the inputs as column ``x`` and return a mapping of input to result."""
    rows = (
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_stock_rules_at_threshold_boundaries(spark):
    expected = {
        -1: ("Low", "High", 75),
        0: ("Low", "Critical", 100),
        1: ("Low", "High", 75),
        3: ("Low", "High", 75),
        4: ("Low", "Medium", 50),
        9: ("Low", "Medium", 50),
        10: ("Normal", None, None),
        100: ("Normal", None, None),
        101: ("Over", "Medium", 0),
        150: ("Over", "Medium", 0),
        151: ("Over", "High", 0),
        200: ("Over", "High", 0),
        201: ("Over", "Critical", 0),
        None: (None, None, None),
    }
    rules = (stock_rules.stock_status, stock_rules.alert_level, stock_rules.reorder_qty)
    assert (
        evaluate(spark, "bigint", expected, *[rule("x") for rule in rules]) == expected
    )


def test_numeric_string_parsing_matches_python_decimal(spark):
    integers = [
        "",
        "0",
        "007",
        "12",
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "1" + "0" * 40,
    ]
    fractions = ["", ".", ".0", ".5", ".050", "." + "9" * 45]
    exponents = ["", "e0", "E2", "e-1", "e+18", "e-39", "e400", "e-400", "e"]
    inputs = [
        "".join(parts)
        for parts in itertools.product(
            ["", "-", " +"], integers, fractions, exponents, ["", " "]
        )
    ]
    inputs += ["\t1", "1\n", "1 2", "1,5", "NaN", "Infinity", "1f", "0x1p3", "--1", "١"]

    def parse_with_decimal(text):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ):
            return None, None, None
        value = Decimal(text)
        bigint_value = int(value) if -(2**63) <= int(value) < 2**63 else None
        return (
            bigint_value,
            float(value) if math.isfinite(float(value)) else None,
            value != int(value),
        )

    actual = evaluate(
        spark,
        "string",
        inputs,
        numbers.to_bigint("x"),
        numbers.to_double("x"),
        numbers.has_fraction("x"),
    )
    for text in inputs:
        bigint_value, double_value, has_fraction = parse_with_decimal(text)
        assert actual[text][:2] == (bigint_value, double_value), text
        assert bigint_value is None or actual[text][2] == has_fraction, text


def test_to_count_accepts_only_digits(spark):
    expected = {
        "007": (7, 7),
        " 1\r\n": (None, 1),
        "9" * 18: (10**18 - 1, 10**18 - 1),
        "1" * 19: (None, None),
        "+1": (None, None),
        "1.0": (None, None),
        "": (None, None),
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            numbers.to_count("x"),
            numbers.to_count("x", padded=True),
        )
        == expected
    )


def test_parse_iso_time_is_strict_and_truncates_to_microseconds(spark):
    expected = {
        "2025-03-09T02:30:00.9999999Z": datetime(2025, 3, 9, 2, 30, 0, 999999),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29T00:00:00",
                "2025-01-01",
                "2025-01-01T00:00:00.",
                "0000-01-01T00:00:00",
            ]
        ),
    }
    assert evaluate(spark, "string", expected, times.parse_iso_time("x")) == expected


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    gap_ts = datetime(2025, 3, 9, 2, 30, 1, 500000)
    since_midnight = times.seconds_between("TIMESTAMP_NTZ '2025-03-09 00:00:00'", "x")
    actual = evaluate(
        spark,
        "timestamp_ntz",
        [gap_ts],
        times.hour_start("x"),
        times.format_seconds("x"),
        since_midnight,
    )
    assert actual[gap_ts] == (
        datetime(2025, 3, 9, 2),
        "2025-03-09 02:30:01",
        Decimal("9001.5"),
    )


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    india_ts = datetime(2025, 11, 2, 11, 0, tzinfo=timezone(timedelta(hours=5.5)))
    columns = times.time_literal(india_ts), times.to_utc_ntz(
        "TIMESTAMP '2025-11-02 05:30:00.000001Z'"
    )
    assert spark.range(1).select(*columns).first() == (
        datetime(2025, 11, 2, 5, 30),
        datetime(2025, 11, 2, 5, 30, 0, 1),
    )


def test_extracts_parent_folder_and_export_time_from_path(spark):
    expected = {
        "a/b/inventory_2025_03_09_02_30_00.json": ("a/b/", datetime(2025, 3, 9, 2, 30)),
        "inventory_2025_15_03_02_30_00.json": ("", None),
        "/inventory_2025_03_09_02_30_00 (1).json": ("/", None),
        "大/": ("大/", None),
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            file_names.parent_folder("x"),
            file_names.export_time("x"),
        )
        == expected
    )
