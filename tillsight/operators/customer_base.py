"""Ledger views shared by most jobs, each computed at most once.

Reading and deduplicating the lines is by far the largest cost of any job. These classes do it
once, materialize the much smaller result, and derive everything else from that.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillsight.functions.numbers import total
from tillsight.functions.times import days, moment
from tillsight.operators import churn, rfm
from tillsight.operators.bookings import (
    NEW_PRODUCTS,
    aggregate_ledger_bookings,
    aggregate_line_bookings,
    select_activity,
)
from tillsight.operators.cleaning import clean_lines, filter_valid_lines
from tillsight.operators.cohorts import RETAIL, cohort
from tillsight.operators.lifetime_value import with_lifetime_value
from tillsight.operators.skew import join_customers, apply_per_customer
from tillsight.operators.totals import (
    customer_totals,
    get_first_seen,
    invoice_activity,
    aggregate_line_totals,
)
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.scratch import materialize


class CustomerBase:
    """Current snapshot of the customers in one cohort.

    Attributes:
        everybody: Materialized customer totals for all cohorts, with a ``cohort`` column.
        members: Customer totals for the selected cohort.
    """

    def __init__(
        self,
        totals: DataFrame,
        settings: Settings = DEFAULTS,
        cohort_name: str = RETAIL,
    ):
        """Materialize ``totals``, adding a ``cohort`` column unless one already exists."""
        self.settings = settings
        if "cohort" not in totals.columns:
            totals = totals.withColumn("cohort", cohort(settings))
        self.everybody = materialize(totals)
        self.members = self.everybody.filter(col("cohort") == cohort_name)

    @cached_property
    def latest(self) -> datetime | None:
        """The timestamp of this cohort's latest line, ignoring other cohorts."""
        return self.members.agg(F.max("last_ts")).first()[0]

    @property
    def as_of(self) -> Column:
        """The reference timestamp for current metrics: one day after the latest line."""
        return moment(self.latest) + days(1)

    @property
    def cutoff(self) -> Column:
        """The end of the observation window used to train churn models."""
        return moment(self.latest) - days(self.settings.holdout_days)

    @cached_property
    def metrics(self) -> DataFrame:
        """Totals with recency, frequency and monetary value."""
        return rfm.with_metrics(self.members, self.as_of)

    @cached_property
    def segmented(self) -> DataFrame:
        """Metrics with RFM scores and segment."""
        return rfm.with_segments(self.metrics, self.settings)

    @cached_property
    def valued(self) -> DataFrame:
        """Segmented customers with their lifetime value."""
        return with_lifetime_value(self.segmented, self.settings)


class TradingHistory(CustomerBase):
    """Retail customers with their transaction and product history.

    Attributes:
        activity: Materialized customer activity for all cohorts.
        products: The first-seen timestamp per customer and product.
    """

    def __init__(
        self,
        activity: DataFrame,
        lines: DataFrame,
        settings: Settings = DEFAULTS,
        all_retail: bool = False,
        products: DataFrame | None = None,
    ):
        """Build the history. ``lines`` may contain duplicates and is read only to count products.

        Set ``all_retail`` if an upstream job has already filtered to the retail cohort.
        Pass precomputed ``products`` to avoid reading the lines at all.
        If ``activity`` contains bookings, totals and product counts are summed from those.
        """
        totals = customer_totals(activity)
        if all_retail:
            totals = totals.withColumn("cohort", lit(RETAIL))
        super().__init__(totals, settings)
        self._booked = activity
        self.activity = select_activity(activity)
        self.products = (
            get_first_seen(lines, "stock_code") if products is None else products
        )
        if products is None and NEW_PRODUCTS in activity.columns:
            self._new_products = activity
        else:
            self._new_products = self.products.withColumn(NEW_PRODUCTS, lit(1))

    @cached_property
    def retail_activity(self) -> DataFrame:
        """The activity of retail customers."""
        return self._only_retail(self.activity)

    @cached_property
    def holdout(self) -> DataFrame:
        """Totals at the cutoff, with ``is_churned`` and ``outcome_spend`` from the holdout period."""
        return materialize(
            churn.compute_totals_at_cutoff(self._booked, self.members, self.cutoff)
        )

    @cached_property
    def segmented_at_cutoff(self) -> DataFrame:
        """``holdout`` with segments computed only from activity up to the cutoff."""
        latest_ts = self.holdout.agg(F.max("last_ts")).first()[0]
        metrics = rfm.with_metrics(self.holdout, moment(latest_ts) + days(1))
        return rfm.with_segments(metrics, self.settings)

    @cached_property
    def product_counts(self) -> DataFrame:
        """Distinct product counts per customer, current and at the cutoff, computed in one pass."""
        counts = self._new_products.groupBy("customer_id").agg(
            total(NEW_PRODUCTS).alias("by_now"),
            total(NEW_PRODUCTS, col("invoice_ts") <= self.cutoff).alias("by_cutoff"),
        )
        return materialize(counts)

    @cached_property
    def training_rows(self) -> DataFrame:
        """Features at the cutoff and the churn label, for customers seen by then."""
        totals = churn.compute_totals_at_cutoff(self._booked, self.members, self.cutoff)
        features = churn.with_features(
            self.with_products(totals, "by_cutoff"), self.cutoff
        )
        return features.select("customer_id", *churn.FEATURES, churn.LABEL)

    @cached_property
    def scoring_rows(self) -> DataFrame:
        """The current features of every retail customer."""
        features = churn.with_features(self.with_products(self.members), self.as_of)
        return features.select("customer_id", *churn.FEATURES)

    @cached_property
    def rolling_rows(self) -> DataFrame:
        """``training_rows`` at the cutoff and at every earlier multiple of the holdout period."""
        rows = churn.build_rolling_datasets(
            self.activity, self.products, self.latest, self.settings.holdout_days
        )
        return self._only_retail(rows).select(*rows.columns)

    def with_products(
        self, totals: DataFrame, count_column: str = "by_now"
    ) -> DataFrame:
        """Add one of the ``product_counts`` to a customer table as ``n_unique_products``."""
        counts = self.product_counts.select(
            "customer_id", col(count_column).alias("n_unique_products")
        )
        return totals.join(counts, "customer_id", "left").fillna(
            {"n_unique_products": 0}
        )

    def _only_retail(self, rows: DataFrame) -> DataFrame:
        # Anti-join on non-retail customers: they are fewer, so more likely to fit in a broadcast.
        non_retail_ids = self.everybody.filter(col("cohort") != RETAIL).select(
            "customer_id"
        )
        return join_customers(rows, non_retail_ids, "left_anti")


def aggregate_ledger_totals(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean raw lines and aggregate them per customer with one shuffle."""
    return apply_per_customer(
        raw, lambda lines: aggregate_line_totals(clean_lines(lines, settings))
    )


def aggregate_ledger_activity(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean raw lines and aggregate them per customer, invoice and timestamp with one shuffle."""
    return apply_per_customer(
        raw, lambda lines: invoice_activity(clean_lines(lines, settings))
    )


def build_ledger_history(
    raw: DataFrame, settings: Settings = DEFAULTS, products: DataFrame | None = None
) -> TradingHistory:
    """Build the trading history from raw lines, reusing precomputed ``products`` if given."""
    bookings = materialize(aggregate_ledger_bookings(raw, settings))
    return TradingHistory(
        bookings, filter_valid_lines(raw, settings), settings, products=products
    )


def build_retail_history(
    retail: DataFrame, settings: Settings = DEFAULTS
) -> TradingHistory:
    """Build the trading history from cleaned lines already filtered to the retail cohort."""
    return TradingHistory(
        materialize(aggregate_line_bookings(retail)), retail, settings, all_retail=True
    )
