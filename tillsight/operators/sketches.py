"""Approximate aggregates from mergeable, bounded-size sketches, for when a sort is too costly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tillsight.functions import sums
from tillsight.functions.literals import literal
from tillsight.functions.times import month_end
from tillsight.operators.lifetime_value import TAIL_PERCENTILES, VALUE_MEASURES
from tillsight.operators.ranking import (
    BucketBoundary,
    BucketBoundaries,
    get_boundary_ranks,
)
from tillsight.operators.rfm import with_overall_segment
from tillsight.operators.statistics import unpivot_measures

# 2^14 registers: about 8 KB per sketch, and a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

_MAX_EXACT_DOUBLE_INT = 2**53


def monthly_summaries(activity: DataFrame) -> DataFrame:
    """Return exact monthly lines and revenue, plus customer and invoice HyperLogLog sketches."""
    # Prefix invoice numbers because the sketch ignores empty strings; nulls stay null.
    prefixed_invoice = concat(lit("#"), "invoice")
    return activity.groupBy(month_end("invoice_ts").alias("month_end")).agg(
        *sums("n_lines"),
        F.sum("net_spend").alias("revenue"),
        hll_sketch_agg("customer_id", _DISTINCT_PRECISION).alias("customers"),
        hll_sketch_agg(prefixed_invoice, _DISTINCT_PRECISION).alias("invoices"),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up the monthly summaries by month, year and ``ALL``, without rereading the activity."""
    date_str = col("month_end").cast("string")
    periods = array(
        date_str.substr(1, len("yyyy-MM")), date_str.substr(1, len("yyyy")), lit("ALL")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("customers", "invoices")
    ]
    exploded = summaries.withColumn("period", explode(periods))
    return exploded.groupBy("period").agg(*sums("n_lines", "revenue"), *estimates)


def estimate_value_percentiles(
    clv: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of both CLV measures, per segment and for ``ALL``."""
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        with_overall_segment(unpivot_measures(clv, VALUE_MEASURES, keep=["segment"]))
        .groupBy("segment", "measure")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("pct", "estimate"))
        .select("segment", "measure", "pct", "n", "estimate")
    )


def estimate_quantile_boundaries(
    customers: DataFrame, measures: Sequence[str], num_buckets: int
) -> BucketBoundaries:
    """Approximate ``compute_quantile_boundaries`` by aggregating, not sorting or shuffling rows.

    Many customers share a value, such as a single order, so a boundary usually falls within a tie.
    First estimate the boundary value, then compute the boundary's exact rank among the tied rows,
    and finally estimate the customer ID at that rank.
    """
    boundaries = {name: [] for name in measures}
    row_count = customers.count()
    if not row_count:
        return boundaries

    ranks = get_boundary_ranks(row_count, num_buckets)
    values = customers.selectExpr(
        *[_approx_values_at_ranks(name, ranks, row_count) for name in measures]
    ).first()
    targets = [
        (name, rank, value)
        for name, estimates in zip(measures, values)
        for rank, value in zip(ranks, estimates)
    ]

    count_exprs = [
        f"array(count_if({name} < {literal(value)}), count_if({name} = {literal(value)}))"
        for name, _, value in targets
    ]
    tie_counts = customers.selectExpr(*count_exprs).first()

    def estimate_ids(base_ids: Sequence[int]) -> list[int]:
        offset_aggs = []
        for (name, rank, value), (num_below, num_tied), base_id in zip(
            targets, tie_counts, base_ids
        ):
            offset_sql = (
                f"if({name} = {literal(value)}, customer_id - {base_id}BD, NULL)"
            )
            offset_aggs.append(
                _approx_values_at_ranks(offset_sql, [rank - num_below], num_tied)
            )
        offsets = customers.selectExpr(*offset_aggs).first()
        return [base_id + int(offset) for base_id, (offset,) in zip(base_ids, offsets)]

    ids = estimate_ids([0] * len(targets))
    if max(map(abs, ids)) >= _MAX_EXACT_DOUBLE_INT:
        # The sketch's doubles lose precision on IDs this large; refine with offsets from the estimate.
        ids = estimate_ids(ids)
    for (name, _, value), customer_id in zip(targets, ids):
        boundaries[name].append(BucketBoundary(value, customer_id))
    return boundaries


def _approx_values_at_ranks(
    expression: str, ranks: Sequence[int], row_count: int
) -> str:
    """Build a SQL aggregate that estimates the values at ``ranks``, clamped to the valid range."""
    quantiles = ", ".join(
        literal(min(max((rank - 0.5) / row_count, 0.0), 1.0)) for rank in ranks
    )
    return (
        f"percentile_approx(double({expression}), array({quantiles}), {_RANK_ACCURACY})"
    )
