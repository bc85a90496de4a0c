"""Tests for the money, period, chart label and CSV parsing column expressions."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from townledger.functions import csv_text, labels, money, periods
from townledger.operators.ordering import create_local_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``{input: expected}`` cases."""

    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        df = create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
        assert dict(df.select("x", column_fn("x")).collect()) == cases

    return assert_cases


def test_cents_avoids_floating_point_error(check):
    cases = {
        0.29: 29,
        -1.15: -115,
        4.35: 435,
        9_999_999_999_999.99: 10**15 - 1,
        None: None,
    }
    check(money.cents, "double", cases)


def test_sum_in_cents_preserves_precision_with_mixed_magnitudes(spark):
    df = create_local_df(spark, [(1e13,), *[(0.01,)] * 1_000, (-1e13,)], "x double")
    assert df.agg(money.cents_to_units(F.sum(money.cents("x")))).first()[0] == 10.0


def test_only_strict_sum_propagates_nulls(spark):
    df = create_local_df(spark, [(1, None), (None, None)], "x long, y long")
    sums_df = df.agg(
        money.strict_sum("x"), money.sum_or_zero("x"), money.sum_or_zero("y")
    )
    assert sums_df.first() == (None, 1, 0)
    assert df.select(money.row_sum("x", "y")).collect() == [(1,), (0,)]


def test_sum_as_decimal_avoids_long_overflow(spark):
    values = [2**62 + 3, 2**62 + 5, 2**62, -7]
    df = create_local_df(spark, [(value,) for value in values], "x long")
    assert df.agg(money.sum_as_decimal("x")).first()[0] == sum(values)
    with pytest.raises(ArithmeticException):
        df.agg(money.strict_sum("x")).collect()


def test_relative_change_is_null_for_zero_base(check):
    cases = {40.0: 0.25, -50.0: -2.0, 0.0: None, None: None}
    check(lambda base: money.relative_change(base, lit(50.0)), "double", cases)


def test_parse_period_requires_exact_format(check):
    malformed = [
        "13.2022",
        "00.2022",
        "9.2024",
        " 09.2024",
        "09.2024\n",
        "2024-09",
        "",
        None,
    ]
    cases = {"01.2021": date(2021, 1, 1), "12.2024": date(2024, 12, 1)}
    check(periods.parse_period, "string", cases | dict.fromkeys(malformed))


def test_signed_percent(check):
    cases = {
        0.123: "+12.3%",
        0.0: "+0.0%",
        0.0625: "+6.3%",
        -0.0001: "−0.0%",
        25.0: "+2500.0%",
    }
    check(labels.signed_percent, "double", cases | {None: None})


def test_whole_number(check):
    cases = {2.5: "3", -2.5: "−3", -0.4: "0", 1_234_567.5: "1,234,568", None: None}
    check(labels.whole_number, "double", cases)


def test_short_number(check):
    small = {0.0: "0.0", 0.534: "530m", -0.0421: "−42m", 0.0000071: "7.1µ", None: None}
    large = {
        1.25: "1.3",
        42.4: "42",
        125.0: "130",
        996.0: "1.0k",
        -15_400_000.0: "−15M",
    }
    check(labels.short_number, "double", small | large)


def test_split_fields_round_trips_csv_writer_output(check):
    rng, cases = random.Random(0), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('NA," я\\', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = [
            None if field in ("", "NA") else field for field in fields
        ]
    check(csv_text.split_fields, "string", cases)


def test_split_fields_returns_null_for_malformed_quoting(check):
    # Synthetic lines with deliberately invalid quoting.
    malformed = ['a"b,c', '"a"b,c', 'a,"b', 'a, "b"', '"""']
    check(csv_text.split_fields, "string", dict.fromkeys(malformed))


def test_split_fields_handles_very_long_quoted_field(check):
    check(
        csv_text.split_fields,
        "string",
        {'"' + 'a"",' * 100_000 + '"': ['a",' * 100_000]},
    )
