"""Test edge cases of the column expression helpers."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import expr, lit

from tests.comparing import to_sorted_tuples
from tillsight.functions import display
from tillsight.functions.literals import literal
from tillsight.functions.numbers import ratio, ratio_or_zero, rounded_mean
from tillsight.functions.times import moment, month_ends, full_days_between


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_full_days_between_ignores_dst_transition(spread_spark):
    start = moment(datetime(2023, 3, 12, 2, 30))
    ends = [moment(datetime(2023, 4, 11, 2, minute)) for minute in (29, 30)]
    assert evaluate(spread_spark, *[full_days_between(start, end) for end in ends]) == [
        29,
        30,
    ]


def test_month_ends_include_boundary_months_and_leap_days(spark):
    months = month_ends(
        moment(datetime(2023, 12, 31, 23)), moment(datetime(2024, 2, 1))
    )
    assert evaluate(spark, months) == [
        [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    ]


def test_ratios_handle_division_by_zero(spark):
    assert evaluate(spark, ratio(lit(1), "id"), ratio_or_zero(lit(1), "id")) == [
        None,
        0,
    ]


def test_means_are_rounded_half_to_even(spark):
    groups = [
        ["0.05"],
        ["0.15"],
        ["0.1", "0.4"],
        ["-0.25"],
        ["-0.35"],
        ["1", "1", "0"],
        ["-0.051"],
    ]
    rows = [
        (group_id, Decimal(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    df = spark.createDataFrame(rows, "number int, value decimal(38,3)")
    means = [
        mean
        for _, mean in to_sorted_tuples(
            df.groupBy("number").agg(rounded_mean("value", 1))
        )
    ]
    assert means == [
        float(round(sum(map(Fraction, group)) / len(group), 1)) for group in groups
    ]


def test_mean_just_above_half_rounds_up(spark):
    df = spark.range(100_000).selectExpr(
        "CAST(if(id = 0, 0.501, 0.5) AS decimal(38,3)) value"
    )
    assert df.agg(rounded_mean("value", 0)).first()[0] == 1


def test_display_formatting(spark):
    amounts = ["1204500.5", "1204501.5", "-0.4", "-15"]
    pounds = [display.format_pounds(lit(Decimal(amount))) for amount in amounts]
    assert evaluate(spark, *pounds) == ["£1,204,500", "£1,204,502", "£0", "£-15"]
    percentages = [
        display.format_percent(lit(fraction)) for fraction in (0.125, 0.375, 1.0)
    ]
    assert evaluate(spark, *percentages) == ["12%", "38%", "100%"]
    labels = [display.format_cell_label(lit(1250), lit(mean)) for mean in (3e9, None)]
    assert evaluate(spark, *labels) == ["1250 customers (avg CLV £3000000000.0)", None]


def test_sql_literals_round_trip(spread_spark):
    values = [
        "it's a \\ 'quote'\n${path}",
        -(2**63),
        0.1 + 0.2,
        1e-300,
        Decimal("-12345678901234567890.001"),
        date(2024, 2, 29),
        datetime(2023, 3, 12, 2, 30, 0, 1),
    ]
    assert evaluate(spread_spark, *[expr(literal(value)) for value in values]) == values
