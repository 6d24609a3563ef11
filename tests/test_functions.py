"""Edge-case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

from starmill.functions import numbers, text, times
from starmill.session import create_local_dataframe


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], "value string"
    )
    actual = (
        input_df.select("value", column_fn("value").alias("result"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(actual["value"], actual["result"], strict=True)) == expected


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_maps(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, " a": False},
    )


def test_folding_ignores_case_accents_and_trailing_spaces(spark):
    expected = {
        "CARTÃO  ": "cartao",
        " Çé": " ce",
        "ÿÑü\t": "ynu\t",
        "øß": "øß",
        " ": None,
    }
    assert_maps(spark, text.folded, expected)


def test_parse_integer_accepts_only_signed_32_bit_ascii_integers(spark):
    valid_cases = {" 7 ": 7, "+3": 3, "-0": 0, "007": 7, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        ["2147483648", "1.0", "1e2", "\t1", "1\n", "٣", "", None]
    )
    assert_maps(spark, numbers.parse_integer, valid_cases | invalid_cases)


def test_parse_amount_rounds_half_away_from_zero_and_rejects_invalid_values(spark):
    rounding_cases = {
        "9.905": "9.91",
        "-9.905": "-9.91",
        "0.004" + "9" * 60: "0",
        "0" * 50 + "1": "1",
    }
    invalid_cases = dict.fromkeys(
        ["9999999999.995", "12,50", "$ 9.90", ".5", "5.", "1e2"]
    )
    expected = {
        value: Decimal(amount) for value, amount in rounding_cases.items()
    } | invalid_cases
    assert_maps(spark, numbers.parse_amount, expected)


def test_parse_measure_rounds_to_integer(spark):
    expected = {
        "225.5": 226,
        "-0.5": -1,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert_maps(spark, numbers.parse_measure, expected)


def test_parse_time_accepts_short_formats_and_rejects_invalid_timestamps(spark):
    valid_cases = {
        "2017-1-2 3:4:5": datetime(2017, 1, 2, 3, 4, 5),
        " 2016-02-29 ": datetime(2016, 2, 29),
        "2017-03-05 7": datetime(2017, 3, 5, 7),
        # This time falls in a DST gap in the session time zone.
        "2017-10-15 00:30": datetime(2017, 10, 15, 0, 30),
    }
    invalid_cases = dict.fromkeys(
        [
            "2017-02-30",
            "05-03-2017",
            "0999-01-01",
            "2017-03-05T10:00:00",
            "2017-03-05 24:00",
            "2017-03-05 10:00:60",
            "2017-03-05 10:00:00.5",
            "2017-03-05 noon",
            "2017-03",
        ]
    )
    assert_maps(spark, times.parse_time, valid_cases | invalid_cases)


def test_prorate_is_exact_when_product_exceeds_64_bits(spark):
    cases = [(-100, 1, 3, -33), (10**17 + 1, 10**17, 10**17 + 2, 10**17 - 1)]
    df = create_local_dataframe(
        spark, cases, "units bigint, part bigint, whole bigint, expected bigint"
    )
    actual_df = df.withColumn("expected", numbers.prorate(df.units, df.part, df.whole))
    assert [tuple(row) for row in actual_df.collect()] == cases


def test_ratio_avoids_double_rounding(spark):
    cases = [
        (57, 200, Decimal("0.29")),
        (-57, 200, Decimal("-0.29")),
        (57, -200, Decimal("-0.29")),
        (5 * 10**15 - 1, 10**18, Decimal("0.00")),
        (1, 0, None),
        (None, 1, None),
    ]
    df = create_local_dataframe(
        spark, cases, "a bigint, b bigint, expected decimal(18,2)"
    )
    assert [
        tuple(row) for row in df.select("a", "b", numbers.ratio("a", "b")).collect()
    ] == cases
