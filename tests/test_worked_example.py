"""End-to-end tests on a synthetic 24-line CSV export, checked against hand-calculated values."""

from datetime import date

import pytest

from tests.building import HEADER
from tests.comparing import to_sorted_tuples
from tillsight.operators.churn import label_by_inactivity
from tillsight.operators.revenue import compute_kpi_summary, monthly_revenue
from tillsight.operators.rfm import RFM_COLUMNS
from tillsight.plans.data_quality import cleaning_audit
from tillsight.plans.inputs import load_history
from tillsight.settings import DEFAULTS, Settings

RECORDS = """\
1001,A1,MUG,10,2011-01-10 10:00:00,5.00,1.0,
1001,A1,MUG,10,2011-01-10 10:00:00,5.00,1.0,
1001,B2,CAFÉ SIGN,4,2011-01-10 10:00:00,2.50,1.0,
1001,B2,"SIGN, SMALL",4,2011-01-10 10:00:00,2.50,1.0,
1002,15056BL,PARASOL,20,2011-06-01 09:00:00,5.00,1.0,
1002,POST,POSTAGE,1,2011-06-01 09:00:00,18.00,1.0,
C1003,A1,MUG,-2,2011-06-05 09:00:00,5.00,1.0,
1004,A1,MUG,10,2011-12-09 12:00:00,5.00,1.0,
2001,A1,MUG,8,2011-09-10 12:00:00,5.00,2.0,
2002,A1,SAMPLE,1,2011-11-01 12:00:00,0.00,2.0,
3001,A1,MUG,6,2011-08-12 12:00:00,5.00,3.0,
3002,A1,MUG,6,2011-09-11 12:00:00,5.00,3.0,
4001,A1,MUG,4,2011-03-01 18:00:00,5.00,4.0,
4002,A1,MUG,4,2011-03-31 17:59:00,5.00,4.0,
5001,A1,MUG,3,2011-05-01 12:00:00,5.00,5.0,
C5002,A1,MUG,-3,2011-10-01 12:00:00,5.00,5.0,
6001,PADS,PADS,1000,2011-12-01 13:00:00,0.001,6.0,
7001,A1,MUG,10,2011-07-01 12:00:00,5.00,7.0,
7002,B2,SIGN,20,2011-09-10 13:00:00,2.50,7.0,
8001,A1,MUG,1001,2011-12-20 12:00:00,1.00,8.0,
C9001,A1,MUG,-1,2011-02-01 12:00:00,5.00,9.0,
9101,PADS,PADS,3000,2011-04-01 12:00:00,0.01,10.0,
C9102,A1,MUG,-1,2011-04-02 12:00:00,100.00,10.0,
9201,A1,MUG,20,2011-04-15 12:00:00,5.00,,
"""


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    (folder / "till.csv").write_bytes(f"{HEADER}\n{RECORDS}".encode("latin-1"))
    return str(folder)


@pytest.fixture(scope="module")
def history(spark, export_dir):
    return load_history(spark, export_dir, DEFAULTS)


def test_cleaning_audit_counts_rows_dropped_per_rule(spark, export_dir):
    audit = to_sorted_tuples(
        cleaning_audit(spark, export_dir), "step", "rows_dropped", "rows_left"
    )
    assert audit == [
        (0, 0, 24),
        (1, 1, 23),
        (2, 1, 22),
        (3, 0, 22),
        (4, 1, 21),
        (5, 1, 20),
    ]


def test_cohort_thresholds_are_exclusive_and_wholesale_takes_precedence(history):
    cohorts = dict(to_sorted_tuples(history.everybody, "customer_id", "cohort"))
    non_retail = {8: "wholesale", 9: "excluded", 10: "wholesale"}
    assert cohorts == dict.fromkeys(range(1, 8), "retail") | non_retail


def test_rfm_scores_and_segments(history):
    assert to_sorted_tuples(history.segmented, *RFM_COLUMNS) == [
        (1, 1, 4, 210, 5, 5, 5, 5, "Champions"),
        (2, 91, 1, 40, 1, 1, 2, 2, "Hibernating"),
        (3, 90, 2, 60, 3, 2, 4, 3, "Loyal Customers"),
        (4, 253, 2, 40, 1, 3, 3, 3, "At Risk"),
        (5, 70, 2, 0, 4, 4, 1, 2, "Potential Loyalist"),
        (6, 8, 1, 1, 5, 1, 1, 1, "Promising"),
        (7, 90, 2, 100, 3, 5, 5, 5, "Loyal Customers"),
    ]


def test_churn_requires_more_than_ninety_inactive_days(history):
    churned = label_by_inactivity(history.metrics).filter("is_churned")
    assert to_sorted_tuples(churned, "customer_id", "recency") == [(2, 91), (4, 253)]


def test_projection_requires_thirty_full_days_of_history(history):
    assert to_sorted_tuples(
        history.valued, "customer_id", "active_span_days", "projected_annual_value"
    ) == [
        (1, 333, pytest.approx(210 / 333 * 365)),
        (2, 0, None),
        (3, 30, 730),
        (4, 29, None),
        (5, 153, 0),
        (6, 0, None),
        (7, 71, pytest.approx(100 / 71 * 365)),
    ]


def test_training_features_exclude_lines_after_cutoff(history):
    assert to_sorted_tuples(history.training_rows) == [
        (1, 97, 3, 160, 243, 3, 160 / 3, 1 / 3, 0),
        (2, 0, 1, 40, 0, 1, 40, 0, 1),
        (3, 29, 1, 30, 29, 1, 30, 0, 0),
        (4, 162, 2, 40, 192, 1, 20, 0, 1),
        (5, 132, 1, 15, 132, 1, 15, 0, 0),
        (7, 71, 1, 50, 71, 1, 50, 0, 0),
    ]


def test_revenue_reports(history):
    months, revenues = zip(*to_sorted_tuples(monthly_revenue(history)))
    assert (months[1], months[-1]) == (date(2011, 2, 28), date(2011, 12, 31))
    assert revenues == (70, 0, 40, 0, 15, 90, 50, 30, 120, -15, 0, 51)
    assert to_sorted_tuples(compute_kpi_summary(history)) == [
        (7, 14, 451, "2011-01-10 to 2011-12-09")
    ]


def test_settings_override_default_thresholds(spark, export_dir):
    settings = Settings(
        non_product_codes=("B2", "it's \\ odd"),
        wholesale_units=999.5,
        inactivity_days=89,
        holdout_days=200,
        min_projection_days=29,
    )
    history = load_history(spark, export_dir, settings)
    clv_rows = to_sorted_tuples(
        history.valued, "customer_id", "monetary", "has_sufficient_history"
    )
    assert clv_rows == [
        (1, 208, True),
        (2, 40, False),
        (3, 60, True),
        (4, 40, True),
        (5, 0, True),
        (7, 50, False),
    ]
    assert (
        label_by_inactivity(history.metrics, settings).filter("is_churned").count() == 4
    )
    assert to_sorted_tuples(history.training_rows, "customer_id", "is_churned") == [
        (1, 0),
        (4, 1),
        (5, 0),
    ]
