"""Recency, frequency and monetary value (RFM): metrics, quintile scores and named segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    lit,
    row_number,
)

from tillsight.errors import IncompleteGridError
from tillsight.functions.literals import array_literal
from tillsight.functions.numbers import rounded_mean
from tillsight.functions.times import full_days_between
from tillsight.operators.ranking import (
    BucketBoundaries,
    bucket_by_boundaries,
    compute_quantile_boundaries,
)
from tillsight.operators.skew import broadcast_if_small
from tillsight.settings import DEFAULTS, Settings

MEASURES = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "fm_score")
RFM_COLUMNS = ("customer_id", *MEASURES, *SCORE_COLUMNS, "segment")
SCORES = (1, 2, 3, 4, 5)
UNCLASSIFIED = "Unclassified"
ALL_SEGMENTS = "ALL"


def with_metrics(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add recency at ``as_of``, frequency and monetary value. Cancellations count in all three."""
    return totals.withColumns(
        {
            "recency": full_days_between("last_ts", as_of),
            "frequency": col("n_invoices"),
            "monetary": col("net_spend"),
        }
    )


def with_segments(
    metrics: DataFrame,
    settings: Settings = DEFAULTS,
    boundaries: BucketBoundaries | None = None,
) -> DataFrame:
    """Add RFM scores from 1 to 5 and the segment, using ``boundaries`` or the input's quintiles.

    Equal recencies share a score, and the most recent score 5. Frequency and spend are highly
    correlated, so their scores are averaged into one, rounded half to even.
    """
    segment = _lookup_segment(settings.segment_grid)
    if boundaries is None:
        boundaries = compute_quantile_boundaries(metrics, MEASURES, len(SCORES))
    recency_bucket = bucket_by_boundaries(
        "recency", boundaries["recency"], split_ties=False
    )
    scored = metrics.withColumns(
        {
            "r_score": len(SCORES) + 1 - recency_bucket,
            "f_score": bucket_by_boundaries("frequency", boundaries["frequency"]),
            "m_score": bucket_by_boundaries("monetary", boundaries["monetary"]),
        }
    )
    fm_score = expr("int(rint((f_score + m_score) / 2))")
    return scored.withColumn("fm_score", fm_score).withColumn("segment", segment)


def apply_segment_grids(scored: DataFrame, grids: DataFrame) -> DataFrame:
    """Return every customer's segment under each rule set in ``grids``.

    Each grid is first expanded to all 25 cells, so customers can be matched with an equi-join.
    """
    scores = explode(array_literal(SCORES))
    cells = grids.select("grid").distinct().withColumn("r_score", scores)
    cells = cells.withColumn("fm_score", scores)
    segment_lookup = cells.join(grids, cells.columns, "left").fillna(
        {"segment": UNCLASSIFIED}
    )
    return (
        scored.drop("segment")
        .join(broadcast_if_small(segment_lookup), ["r_score", "fm_score"])
        .select("grid", "customer_id", "r_score", "fm_score", "segment")
    )


def profile_groups(
    metrics: DataFrame, group_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return each group's size, its RFM means rounded to one decimal, and any ``extra_aggs``."""
    means = [rounded_mean(name, 1).alias(f"avg_{name}") for name in MEASURES]
    extra_cols = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return metrics.groupBy(group_col).agg(
        count("*").alias("customers"), *means, *extra_cols
    )


def profile_segments(scored: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Profile and rank the segments, largest first. The window holds one row per segment."""
    rank = (
        row_number()
        .over(Window.orderBy(desc("customers"), "segment"))
        .alias("size_rank")
    )
    profile = profile_groups(scored, "segment", **extra_aggs)
    base_cols = [name for name in profile.columns if name not in extra_aggs]
    return profile.select(*base_cols, rank, *extra_aggs)


def with_overall_segment(df: DataFrame) -> DataFrame:
    """Emit every row twice: once under its own segment and once under ``ALL``."""
    return df.withColumn("segment", explode(array("segment", lit(ALL_SEGMENTS))))


def validate_segment_grid(grid: Mapping[int, Sequence[str]]) -> None:
    """Check that all 25 grid cells have a segment, so that no customer is left unclassified."""
    for score in SCORES:
        segment_names = grid.get(score, ())
        if (
            len(segment_names) != len(SCORES)
            or not all(segment_names)
            or UNCLASSIFIED in segment_names
        ):
            raise IncompleteGridError(
                f"The segment grid would leave customers with recency score {score} unclassified"
            )


def _lookup_segment(grid: Mapping[int, Sequence[str]]) -> Column:
    validate_segment_grid(grid)
    segment_names = array_literal(name for score in SCORES for name in grid[score])
    return element_at(segment_names, expr(f"(r_score - 1) * {len(SCORES)} + fm_score"))
