"""Distributions, correlations and scaling of numeric customer columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tillsight.functions import alias_expressions, sums
from tillsight.functions.numbers import integer_divide, ratio
from tillsight.operators.ranking import with_running_sums
from tillsight.operators.spines import fill_labels


class ColumnScale(NamedTuple):
    """A column's mean and population standard deviation."""

    mean: float
    std: float


def compute_scales(df: DataFrame, columns: Sequence[str]) -> Mapping[str, ColumnScale]:
    """Compute each column's mean and population standard deviation in a single pass."""
    agg_exprs = []
    for name in columns:
        value = col(name).cast("double")
        std = when(_is_non_constant(value), stddev_pop(value)).otherwise(0.0)
        agg_exprs.append(array(avg(value), std))
    return {
        name: ColumnScale(*stats)
        for name, stats in zip(columns, df.agg(*agg_exprs).first())
    }


def standardize(df: DataFrame, scales: Mapping[str, ColumnScale]) -> DataFrame:
    """Replace the columns in ``scales`` with their z-scores; constant columns become 0."""
    return df.withColumns(
        {
            name: (col(name).cast("double") - mean) / std if std else lit(0.0)
            for name, (mean, std) in scales.items()
        }
    )


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``measure`` and a double ``value``, dropping null values."""
    doubles_df = df.selectExpr(
        *keep, *[f"double({name}) AS {name}" for name in columns]
    )
    return doubles_df.unpivot(list(keep), list(columns), "measure", "value").filter(
        "value IS NOT NULL"
    )


def describe(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return count, mean, standard deviation, min, max and percentiles per column (``measure``).

    Nulls are ignored. Percentiles are exact and interpolated. They come from a distributed
    running count over the distinct values, because the built-in ``percentile`` collects all
    distinct values in one task.
    """
    value = col("value")
    weight = col("weight")
    n = col("total_weight")
    value_counts = (
        unpivot_measures(df, columns)
        .groupBy("measure", "value")
        .agg(count("*").alias("weight"))
    )
    cumulative_df = with_running_sums(
        value_counts.withColumn("mass", value * weight),
        ["value"],
        ["weight", "mass"],
        ["measure"],
    )

    def percentile(percent: int) -> Column:
        position = (n - 1) * percent
        lower = F.min(
            when(col("running_weight") > integer_divide(position, 100), value)
        )
        upper = F.min(
            when(col("running_weight") > integer_divide(position + 99, 100), value)
        )
        return (lower + (upper - lower) * (F.max(position % 100) / 100)).alias(
            f"p{percent}"
        )

    mean = col("total_mass") / n
    sum_of_squares = when(
        _is_non_constant(value), F.sum(weight * (value - mean) ** 2)
    ).otherwise(0.0)
    summary = cumulative_df.groupBy("measure").agg(
        F.max(n).alias("n"),
        F.max(mean).alias("mean_value"),
        sqrt(ratio(sum_of_squares, F.max(n) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *map(percentile, percents),
        F.max(value).alias("max_value"),
    )
    return fill_labels(summary, "measure", columns, zeros=["n"])


def compute_distribution_shifts(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's mean in both DataFrames and the exact Kolmogorov-Smirnov distance.

    The distance is the maximum absolute difference between the two empirical CDFs.
    """
    samples = ("before", "after")
    combined_df = unpivot_measures(before_df, columns).selectExpr(
        "*", "1 AS before", "0 AS after"
    )
    combined_df = combined_df.union(
        unpivot_measures(after_df, columns).selectExpr("*", "0 AS before", "1 AS after")
    )
    value_counts = combined_df.groupBy("measure", "value").agg(*sums(*samples))
    cumulative_df = with_running_sums(
        value_counts, ["value"], samples, within=["measure"]
    )
    before_cdf, after_cdf = (
        ratio(f"running_{sample}", f"total_{sample}") for sample in samples
    )
    return cumulative_df.groupBy("measure").agg(
        *alias_expressions(
            **{f"mean_{s}": f"try_divide(sum(value * {s}), sum({s}))" for s in samples}
        ),
        F.max(F.abs(before_cdf - after_cdf)).alias("ks_distance"),
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix; entries for constant columns are null."""
    values = {name: col(name).cast("double") for name in columns}
    corr_exprs = {
        (name, name): when(_is_non_constant(value), 1.0)
        for name, value in values.items()
    }
    for first, second in combinations(columns, 2):
        x, y = values[first], values[second]
        pearson = ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        corr_exprs[first, second] = corr_exprs[second, first] = when(
            _is_non_constant(x) & _is_non_constant(y), pearson
        )
    matrix = [
        struct(
            lit(row).alias("measure"),
            *[corr_exprs[row, name].alias(name) for name in columns],
        )
        for row in columns
    ]
    return df.agg(array(*matrix).alias("matrix")).select(inline("matrix"))


def _is_non_constant(value: Column) -> Column:
    """Check whether a column varies. Uses min/max, as rounding can give a nonzero variance."""
    return F.min(value) < F.max(value)
