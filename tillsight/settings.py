"""Business rules and model parameters, with their defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from numbers import Real
from typing import get_origin

# Non-product stock codes: postage, fees, discounts, adjustments and test entries.
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "M",
    "C2",
    "D",
    "ADJUST",
    "ADJUST2",
    "BANK CHARGES",
    "CRUK",
    "TEST001",
    "TEST002",
)

# Segment names by recency score; each row is ordered by frequency-monetary score, 1 to 5.
SEGMENT_GRID = {
    5: ("Promising", "Potential Loyalist", "Loyal Customers", "Champions", "Champions"),
    4: (
        "New Customers",
        "Potential Loyalist",
        "Loyal Customers",
        "Loyal Customers",
        "Champions",
    ),
    3: (
        "About To Sleep",
        "Need Attention",
        "Loyal Customers",
        "Loyal Customers",
        "Loyal Customers",
    ),
    2: ("Hibernating", "Hibernating", "At Risk", "At Risk", "Can't Lose Them"),
    1: ("Lost", "Hibernating", "At Risk", "At Risk", "Can't Lose Them"),
}

# Retention actions by risk tier; each row is ordered by value tier, Low to High.
ACTION_GRID = {
    "High": (
        "Cheap automated nudge",
        "Automated retention email",
        "Urgent personal retention offer",
    ),
    "Medium": ("Monitor only", "Standard newsletter", "Proactive early access"),
    "Low": ("No action", "Occasional check-in", "Loyalty rewards"),
}


@dataclass(frozen=True)
class Settings:
    """Tunable business and model settings. Derive variants with ``dataclasses.replace``.

    Attributes:
        non_product_codes: Stock codes dropped during cleaning, matched exactly.
        wholesale_units: Net units per invoice above which a customer is classified as wholesale.
        inactivity_days: Days of inactivity after which a customer counts as churned.
        holdout_days: Length of the holdout period after a cutoff that determines the churn label.
        min_projection_days: Minimum active span required to project an annual value.
        late_after_days: Arrival delay beyond which a feed row is late.
        segment_grid: Segment names by recency score and frequency-monetary score.
        action_grid: Retention actions by risk tier and value tier.
        seed: Random seed for the train/test split, clustering and boosted trees.
        test_percent: Percentage of the modelled customers held out for testing.
        trees: Number of boosted trees.
        tree_depth: Maximum depth of each boosted tree.
        learning_rate: Shrinkage applied to each boosted tree's contribution.
        min_leaf_customers: Minimum customers per leaf; MLlib does not regularize small leaves.
        clusters: Number of k-means clusters.
        cluster_starts: Number of k-means initializations; the best result is kept.
        fit_partitions: Partition count for model fitting; 0 derives it from the customer count.
    """

    non_product_codes: Sequence[str] = NON_PRODUCT_CODES
    wholesale_units: float = 1000.0
    inactivity_days: int = 90
    holdout_days: int = 90
    min_projection_days: int = 30
    late_after_days: int = 7
    segment_grid: Mapping[int, Sequence[str]] = field(default_factory=SEGMENT_GRID.copy)
    action_grid: Mapping[str, Sequence[str]] = field(default_factory=ACTION_GRID.copy)
    seed: int = 42
    test_percent: int = 20
    trees: int = 200
    tree_depth: int = 4
    learning_rate: float = 0.05
    min_leaf_customers: int = 10
    clusters: int = 4
    cluster_starts: int = 10
    fit_partitions: int = 0

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            expected_type = get_origin(setting.type) or setting.type
            if isinstance(value, str) or not isinstance(
                value, Real if expected_type is float else expected_type
            ):
                raise ValueError(
                    f"{setting.name} must be of type {expected_type.__name__}, not {value!r}"
                )
        min_values = {
            "inactivity_days": 1,
            "holdout_days": 1,
            "min_projection_days": 1,
            "late_after_days": 0,
            "trees": 1,
            "tree_depth": 1,
            "min_leaf_customers": 1,
            "clusters": 2,
            "cluster_starts": 1,
            "fit_partitions": 0,
        }
        for name, min_value in min_values.items():
            if getattr(self, name) < min_value:
                raise ValueError(
                    f"{name} must be at least {min_value}, not {getattr(self, name)}"
                )
        if not 0 < self.test_percent < 100:
            raise ValueError(
                f"test_percent must lie between 0 and 100, not {self.test_percent}"
            )


DEFAULTS = Settings()
