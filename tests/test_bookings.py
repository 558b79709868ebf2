"""Tests that sums over bookings match distinct counts over invoice lines. All data is synthetic."""

import random

import pytest

from tests.building import make_line, make_lines_df
from tests.comparing import assert_same_rows
from tillsight.operators import skew
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.customer_base import (
    TradingHistory,
    build_ledger_history,
    build_retail_history,
)
from tillsight.operators.totals import invoice_activity


@pytest.fixture(scope="module")
def raw(spark):
    """Build lines with exact and near duplicates, nulls, cutoff-spanning invoices and customer skew."""
    choice = random.Random(3).choice
    lines = [
        make_line(
            choice([None, *[0] * 20, *range(-40, 40), 2**48 + 1]),
            choice([None, "", "1", "2", "C1"]),
            choice([0, 50, 110, 111, 200]),
            choice([None, -1, 3]),
            choice([None, "0", "1.005", "2", "2"]),
            stock_code=choice([None, "", "A", "a", "B", "POST"]),
        )
        for _ in range(1500)
    ]
    near_duplicates = [line | {"description": None} for line in lines[::7]]
    return make_lines_df(spark, lines + lines[::5] + near_duplicates * 2)


def assert_matches_recomputation(
    history: TradingHistory, cleaned_df, all_retail: bool
) -> None:
    assert skew.heavy_customers(cleaned_df) == [0]
    expected = TradingHistory(
        invoice_activity(cleaned_df), cleaned_df, all_retail=all_retail
    )
    for view in ("activity", "everybody", "training_rows", "scoring_rows"):
        assert_same_rows(getattr(history, view), getattr(expected, view))


def test_retail_history_counts_distinct_invoices_and_products(raw):
    cleaned_df = clean_lines(raw)
    assert_matches_recomputation(
        build_retail_history(cleaned_df), cleaned_df, all_retail=True
    )


def test_ledger_history_drops_only_exact_duplicates(raw):
    assert_matches_recomputation(
        build_ledger_history(raw), clean_lines(raw), all_retail=False
    )
