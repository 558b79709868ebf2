"""A train/test split with exact sizes, stratified by churn label."""

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tillsight.operators.churn import LABEL
from tillsight.operators.ranking import (
    BucketBoundary,
    bucket_by_boundaries,
    collect_rows_at_ranks,
)
from tillsight.settings import DEFAULTS, Settings

TRAIN, TEST = "train", "test"


def with_train_test_split(
    labelled_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a ``side`` column (train or test) to a materialized table of labelled customers.

    Each class is ordered by a seeded hash of the customer id, and its first rows fill its quota
    of the test set. Unlike ``sampleBy``, this is deterministic and independent of partitioning.
    """

    def compute_test_quotas(
        class_counts: Mapping[tuple, int],
    ) -> dict[tuple, list[int]]:
        n_customers = sum(class_counts.values())
        n_test = ceil(Fraction(n_customers * settings.test_percent, 100))
        n_test_churned = round(
            Fraction(n_test * class_counts.get((1,), 0), n_customers or 1)
        )
        return {
            (label,): [n]
            for label, n in enumerate([n_test - n_test_churned, n_test_churned])
            if n
        }

    hashed_df = labelled_df.withColumn(
        "draw", xxhash64(lit(settings.seed), "customer_id")
    )
    sort_keys = ["draw", "customer_id"]
    test_cutoffs = collect_rows_at_ranks(
        hashed_df.select(LABEL, *sort_keys), sort_keys, [LABEL], compute_test_quotas
    )

    is_test = lit(False)
    for (label,), (cutoff,) in test_cutoffs.items():
        in_quota = (
            bucket_by_boundaries(
                "draw", [BucketBoundary(cutoff.draw, cutoff.customer_id)]
            )
            == 1
        )
        is_test |= (col(LABEL) == label) & in_quota
    return hashed_df.withColumn("side", when(is_test, TEST).otherwise(TRAIN)).drop(
        "draw"
    )


def filter_split(split_df: DataFrame, side: str) -> DataFrame:
    """Return the train or test rows, as selected by ``side``."""
    return split_df.filter(col("side") == side)
