"""Tests for shuffle volume and partition sizing on large tables, using synthetic data."""

import pytest

from tests.building import make_line, make_lines_df, write_input_tables
from tests.comparing import to_sorted_tuples
from tests.measuring import measured
from tillsight.incremental.lines import LineTable
from tillsight.incremental.totals import CustomerTotals
from tillsight.operators import skew
from tillsight.plans import preparation, refresh, updates
from tillsight.plans.churn_models import boosted_holdout_scores, compare_churn_models
from tillsight.settings import Settings
from tillsight.sources import schemas
from tillsight.sources.outputs import OutputFolder
from tillsight.streaming.customers import AddedRevenue

NUM_LINES = 6000
# Twenty customers with ten invoices of thirty products each, over ten months.
LINES = [
    make_line(n // 300, str(n // 30), n // 30 * 1.5, stock_code=str(n))
    for n in range(NUM_LINES)
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 400, raising=False)


def test_batch_is_shuffled_once_into_bounded_partitions(spark, output, small_tasks):
    totals = CustomerTotals(output)
    with measured(spark) as metrics:
        totals.absorb(make_lines_df(spark, LINES + LINES[::100]))
    assert totals.added.read().count() == NUM_LINES
    assert metrics["shuffled"] < 1.3 * NUM_LINES
    assert len(totals.added.stored().inputFiles()) >= NUM_LINES / 400


def test_initial_load_cleans_and_stores_lines_with_one_shuffle(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, invoice_lines=LINES + LINES[::100])
    with measured(spark) as metrics:
        merged = updates.merge_feed_into_cleaned(spark, data_dir)
    assert merged.count() == NUM_LINES
    assert metrics["shuffled"] < 1.1 * NUM_LINES


@pytest.mark.parametrize(
    ("broadcast_rows", "share"), [(1000, 0.1), (40, 0.7), (0, 1.1)]
)
def test_inserting_late_lines_shuffles_only_candidate_duplicates(
    spread_spark, tmp_path, monkeypatch, broadcast_rows, share
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    folder = OutputFolder(spread_spark, tmp_path)
    table = LineTable(
        folder, "lines", schemas.LINES_SCHEMA, make_lines_df(spread_spark, LINES)
    )
    late_df = make_lines_df(spread_spark, [*LINES[::100], LINES[0] | {"country": None}])
    with measured(spread_spark) as metrics:
        table.insert_absent(
            late_df.withColumn("customer_id", late_df.customer_id.cast("int"))
        )
    assert to_sorted_tuples(table.read(), "stock_code", "country") == [("0", None)]
    assert metrics["shuffled"] < share * NUM_LINES


def test_products_are_shuffled_once_on_initial_load_and_once_per_batch(
    spread_spark, tmp_path
):
    ledger = make_lines_df(spread_spark, LINES)
    distinct_values = CustomerTotals(
        OutputFolder(spread_spark, tmp_path), count_products=True
    ).values
    with measured(spread_spark) as metrics:
        distinct_values.start(ledger)
    assert distinct_values.stored().count() == NUM_LINES + NUM_LINES / 30
    assert metrics["shuffled"] < 1.1 * NUM_LINES

    batch_df = make_lines_df(
        spread_spark, [*LINES[::300], make_line(0, "0", stock_code="new")]
    )
    with measured(spread_spark) as metrics:
        inserted_df = distinct_values.insert_absent(1, batch_df)
    assert to_sorted_tuples(inserted_df, "customer_id", "invoice", "stock_code") == [
        (0, None, "new")
    ]
    assert metrics["shuffled"] < 1.1 * NUM_LINES


def test_action_refresh_computes_features_and_totals_in_one_pass_over_products(
    spark, tmp_path
):
    data_dir = write_input_tables(
        tmp_path, invoice_lines=[*LINES, make_line(0, "0", 299, stock_code="0")]
    )
    with measured(spark) as metrics:
        actions = updates.refresh_actions_after_feed(
            spark, data_dir, settings=Settings(trees=1)
        )
    assert to_sorted_tuples(actions, "status") == [("unchanged",)] * 20
    assert metrics["shuffled"] < 2.5 * NUM_LINES


def test_rescoring_computes_features_and_totals_in_one_pass_over_products(
    spark, tmp_path
):
    data_dir = write_input_tables(
        tmp_path, invoice_lines=[*LINES, make_line(0, "0", 299, stock_code="0")]
    )
    with measured(spark) as metrics:
        scores = updates.rescore_with_saved_model(
            spark, data_dir, settings=Settings(trees=1)
        )
    assert (
        to_sorted_tuples(scores, "frequency", "n_unique_products") == [(10, 300)] * 20
    )
    assert metrics["shuffled"] < 2.5 * NUM_LINES


def test_added_revenue_shuffles_only_batch_rows_and_hashes(spark, output):
    job = AddedRevenue(output, make_lines_df(spark, LINES))
    batch_lines = [*LINES[::100], *[line | {"quantity": 2} for line in LINES]]
    with measured(spark) as metrics:
        job.process(make_lines_df(spark, batch_lines))
    assert (
        sum(revenue for (revenue,) in to_sorted_tuples(job.result(), "revenue"))
        == 2 * NUM_LINES
    )
    assert metrics["shuffled"] < 2.2 * NUM_LINES


def test_cleaning_scales_partition_count_with_input_size(spark, tmp_path, small_tasks):
    data_dir = write_input_tables(tmp_path, invoice_lines=LINES + LINES[::100])
    partition_sizes = (
        preparation.clean_transactions(spark, data_dir).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == NUM_LINES and max(partition_sizes) <= 2 * 400


def test_batch_with_many_customers_shuffles_products_once(
    spread_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    distinct_values = CustomerTotals(
        OutputFolder(spread_spark, tmp_path), count_products=True
    ).values
    distinct_values.start(make_lines_df(spread_spark, LINES))
    batch_df = make_lines_df(
        spread_spark, [*LINES[::400], make_line(0, "0", stock_code="900")]
    )
    with measured(spread_spark) as metrics:
        inserted_df = distinct_values.insert_absent(1, batch_df)
    assert to_sorted_tuples(inserted_df, "customer_id", "invoice", "stock_code") == [
        (0, None, "900")
    ]
    assert metrics["shuffled"] < 1.1 * NUM_LINES


@pytest.fixture
def short_invoices_dir(tmp_path):
    """Write input tables with one line per invoice and six customers who repurchase on the last day."""
    lines = [line | {"invoice": str(n)} for n, line in enumerate(LINES)]
    return write_input_tables(
        tmp_path, invoice_lines=lines + [make_line(n, "last", 299) for n in range(6)]
    )


def test_stored_lines_are_shuffled_once_for_all_five_analyses(
    spark, short_invoices_dir
):
    with measured(spark) as metrics:
        joined = refresh.analyse_stored_lines(
            spark, short_invoices_dir, settings=Settings(trees=1)
        )
    expected = [(300, None)] * 6 + [(300, 300)] * 8 + [(301, 300)] * 6
    assert to_sorted_tuples(joined, "frequency", "training_products") == expected
    assert metrics["shuffled"] < 2.2 * NUM_LINES


def test_holdout_scoring_shuffles_lines_once(spark, short_invoices_dir):
    with measured(spark) as metrics:
        scores = boosted_holdout_scores(
            spark, short_invoices_dir, settings=Settings(trees=1)
        )
    assert to_sorted_tuples(scores, "customer_id", "is_churned") == [
        (n, int(n >= 6)) for n in range(14)
    ]
    assert metrics["shuffled"] < 1.1 * NUM_LINES


def test_model_comparison_shuffles_lines_once(spark, short_invoices_dir):
    with measured(spark) as metrics:
        report = compare_churn_models(
            spark, short_invoices_dir, settings=Settings(trees=1)
        )
    assert to_sorted_tuples(report, "n_train", "n_test") == [(11, 3)] * 2
    assert metrics["shuffled"] < 1.1 * NUM_LINES
