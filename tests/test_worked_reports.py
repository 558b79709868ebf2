"""Tests for reports on a synthetic 16-line dataset, checked against hand-calculated values.

Times are day offsets from 1 January 2023, and at the default price a line's total equals its
quantity. The last line is on day 200, so the as-of date is day 201 and the cutoffs are days 110 and 20.
"""

from datetime import date
from functools import partial
from math import log1p, nan
from statistics import correlation, mean, pstdev

import pytest

from tests.building import at, make_line, write_input_tables
from tests.comparing import sort_nulls_first, to_sorted_tuples
from tests.side_by_side import side_by_side
from tillsight.catalog import all_jobs

LINES = [
    make_line(1, "1", 0, 10),
    make_line(1, "2", 40, 20, stock_code="10002"),
    make_line(1, "C3", 110, -5),
    make_line(1, "4", 200, 15),
    # Customer 2 has a purchase on each cutoff boundary, exactly 90 days apart.
    make_line(2, "5", 20, 30),
    make_line(2, "6", 110, 30),
    make_line(3, "7", 10, 8),
    make_line(4, "8", 150, 12),
    # Customer 5 repurchases one day after the earlier cutoff's holdout window ends.
    make_line(5, "9", 5, 4),
    make_line(5, "10", 111, 16),
    make_line(6, "11", 30, 2000),
    make_line(7, "C12", 30, -3),
    # One line for each cleaning rule.
    make_line(None, "13", 0, 100),
    make_line(3, "7", 10, 8),
    make_line(1, "1", 0, 2, price="-1"),
    make_line(2, "5", 20, 7, stock_code="POST"),
]

# (day, customer_id, score). Includes one superseded score, one invalid score, one that predates
# the customer's first purchase, and one too recent to have an outcome.
SCORES = [
    (20, 1, 0.2),
    (20, 2, 0.9),
    (20, 2, 0.5),
    (20, 3, 0.8),
    (20, 3, nan),
    (20, 5, 0.5),
]
SCORES += [(20, 4, 0.3), (111, 1, 0.1)]
RUN = ("live", at(20))

TOP, RISK, LOST, FRESH, LOYAL = SEGMENTS = (
    "Champions",
    "At Risk",
    "Lost",
    "Potential Loyalist",
    "Loyal Customers",
)
MEASURES = {
    "recency": [1, 91, 191, 51, 90],
    "frequency": [4, 2, 1, 1, 2],
    "monetary": [40, 60, 8, 12, 20],
}
JAN, FEB, MAR, APR, MAY, JUN, JUL = MONTHS = [
    date(2023, month, last_day)
    for month, last_day in enumerate([31, 28, 31, 30, 31, 30, 31], 1)
]
BOOKED = {
    (JAN, TOP): 10,
    (JAN, RISK): 30,
    (JAN, LOST): 8,
    (JAN, LOYAL): 4,
    (FEB, TOP): 20,
}
BOOKED |= {
    (APR, TOP): -5,
    (APR, RISK): 30,
    (APR, LOYAL): 16,
    (MAY, FRESH): 12,
    (JUL, TOP): 15,
}


def standardize(values) -> list[float]:
    values = list(values)
    return [(value - mean(values)) / pstdev(values) for value in values]


def make_matrix_row(risk_tier: str, sort_order: int, *avg_clvs: int | None) -> tuple:
    labels = (clv and f"1 customers (avg CLV £{clv}.0)" for clv in avg_clvs)
    return (
        risk_tier,
        sort_order,
        *(int(clv is not None) for clv in avg_clvs),
        *avg_clvs,
        *labels,
    )


EXPECTED_AUDITS = {
    "anonymous_share": [(16, 1, 1 / 16, 2250, 100, 100 / 2250)],
    "cohort_summary": [
        ("retail", 5, 5 / 7, 0, 10, 140),
        ("wholesale", 1, 1 / 7, 0, 1, 2000),
        ("excluded", 1, 1 / 7, 1, 1, -3),
    ],
    "excluded_customers": [(6, "wholesale", 2000, 2000), (7, "negative_spend", -3, -3)],
    "exclusion_impact": [
        ("anonymous", 1, 0, 100, 0, 100 / 2250),
        ("duplicate", 1, 1, 8, 1 / 7, 8 / 2150),
        ("price", 1, 1, -2, 1 / 7, -2 / 2142),
        ("non_product", 1, 1, 7, 1 / 7, 7 / 2144),
        ("wholesale", 1, 1, 2000, 1 / 7, 2000 / 2137),
        ("negative_spend", 1, 1, -3, 1 / 7, -3 / 2137),
    ],
    "monthly_revenue_bridge": [
        (JAN, 2162, 100, 8, -2, 7, 2000, -3, 52),
        *(
            (month_end, revenue, *[0] * 6, revenue)
            for month_end, revenue in zip(MONTHS[1:], [20, 0, 41, 12, 0, 15])
        ),
    ],
    "stock_code_audit": [("POST", "MUG", 1, 1, 7, True)],
    "cancellation_matching": [
        (1, "C3", "10001", at(110), -5, "1", at(0), 110),
        (7, "C12", "10001", at(30), -3, None, None, None),
    ],
}

EXPECTED_SEGMENTS_AND_VALUE = {
    "rfm_correlation": [
        (name, *(correlation(values, other) for other in MEASURES.values()))
        for name, values in MEASURES.items()
    ],
    "custom_grid_segments": [
        ("house", 1, 5, 4, "Star"),
        *(
            ("house", *row, "Unclassified")
            for row in [(2, 2, 4), (3, 1, 1), (4, 4, 2), (5, 3, 4)]
        ),
    ],
    "segment_migration": [
        (TOP, TOP, 1, 40, 0.5),
        (TOP, RISK, 1, 60, 0.5),
        ("Hibernating", LOST, 1, 8, 0.5),
        ("Hibernating", LOYAL, 1, 20, 0.5),
        ("Not Yet Seen", FRESH, 1, 12, 1),
    ],
    "segment_churn_backtest": [(TOP, 2, 1, 0.5, 15), ("Hibernating", 2, 1, 0.5, 16)],
    "segment_profile": list(
        zip(SEGMENTS, [1] * 5, *MEASURES.values(), [2, 1, 3, 5, 4])
    ),
    "cluster_features": list(
        zip(
            range(1, 6),
            standardize(MEASURES["recency"]),
            standardize(map(log1p, MEASURES["frequency"])),
            standardize(map(log1p, MEASURES["monetary"])),
        )
    ),
    "clv_projection_backtest": [
        (1, 110, 25 / 110 * 90, 15, True),
        (2, 90, 60, 0, True),
    ],
    "wholesale_account_report": [
        (6, 1, 1, 2000, 5, 1, 1, 1, "Promising", 0, 2000, False, None, 2000, 0, 1)
    ],
    "monthly_revenue_by_segment": [
        (
            month_end,
            segment,
            BOOKED.get((month_end, segment), 0),
            *[int((month_end, segment) in BOOKED)] * 2,
        )
        for month_end in MONTHS
        for segment in SEGMENTS
    ],
    "risk_value_matrix": [
        make_matrix_row("Low", 1, 12, None, 40),
        make_matrix_row("Medium", 2, None, None, 60),
        make_matrix_row("High", 3, 8, 20, None),
    ],
    "customer_directory": list(zip(range(1, 6), range(1, 6), SEGMENTS)),
    "acquisition_retention": [
        (JAN, JAN, 0, 4, 4, 1, 52, 52),
        (JAN, FEB, 1, 4, 1, 0.25, 20, 72),
        (JAN, MAR, 2, 4, 0, 0, 0, 72),
        (JAN, APR, 3, 4, 3, 0.75, 41, 113),
        (JAN, MAY, 4, 4, 0, 0, 0, 113),
        (JAN, JUN, 5, 4, 0, 0, 0, 113),
        (JAN, JUL, 6, 4, 1, 0.25, 15, 128),
        (MAY, MAY, 0, 1, 1, 1, 12, 12),
        (MAY, JUN, 1, 1, 0, 0, 0, 12),
        (MAY, JUL, 2, 1, 0, 0, 0, 12),
    ],
    "segment_product_affinity": [
        (TOP, "10002", 1, 20, 20, 1, 5, 2),
        *(
            (segment, "10001", 1, n, n, 1, 1, 1)
            for segment, n in zip(SEGMENTS, [20, 60, 8, 12, 20])
        ),
    ],
}

EXPECTED_CHURN = {
    "rolling_training_datasets": [
        (at(20), 1, 20, 1, 10, 20, 1, 10, 0, 0),
        (at(20), 2, 0, 1, 30, 0, 1, 30, 0, 0),
        (at(20), 3, 10, 1, 8, 10, 1, 8, 0, 1),
        (at(20), 5, 15, 1, 4, 15, 1, 4, 0, 1),
        (at(110), 1, 0, 3, 25, 110, 2, 25 / 3, 1 / 3, 0),
        (at(110), 2, 0, 2, 60, 90, 1, 30, 0, 1),
        (at(110), 3, 100, 1, 8, 100, 1, 8, 0, 1),
        (at(110), 5, 105, 1, 4, 105, 1, 4, 0, 0),
    ],
    "current_features": [
        (1, 1, 4, 40, 201, 2, 10, 0.25),
        (2, 91, 2, 60, 181, 1, 30, 0),
        (3, 191, 1, 8, 191, 1, 8, 0),
        (4, 51, 1, 12, 51, 1, 12, 0),
        (5, 90, 2, 20, 196, 1, 10, 0),
    ],
    "holdout_population": [
        ("returning", at(110), 2, 4, 2),
        ("churned", at(110), 2, 3, 0),
        ("new", at(110), 1, 0, 1),
    ],
    "returning_customers": [
        (1, at(110), at(200), 15, 90),
        (5, at(5), at(111), 16, 106),
    ],
    "feature_drift": [
        ("recency", 51.25, 84.8, 0.5),
        ("frequency", 1.75, 2, 0.2),
        ("monetary", 24.25, 28, 0.3),
        ("tenure_days", 101.25, 164, 0.8),
        ("n_unique_products", 1.25, 1.2, 0.05),
        ("avg_order_value", 151 / 12, 14, 0.55),
        ("return_rate", 1 / 12, 0.05, 0.25),
    ],
    "churn_rates": [("inactivity", 5, 2, 3, 0.4), ("holdout", 4, 2, 2, 0.5)],
    "repurchase_gap_histogram": [
        (40, 1, 1, 0.2),
        (70, 1, 1, 0.4),
        (90, 2, 2, 0.8),
        (106, 1, 1, 1),
    ],
    "repurchase_gap_summary": [
        ("ALL", 5, 79.2, 90, 90, 99.6),
        (TOP, 3, 200 / 3, 70, 80, 86),
        (RISK, 1, 90, 90, 90, 90),
        (LOYAL, 1, 106, 106, 106, 106),
    ],
    "approx_gap_percentiles": [
        (FEB, 1, 40, 40, 40),
        (APR, 3, 90, 98, 102.8),
        (JUL, 1, 90, 90, 90),
    ],
    "churn_threshold_sweep": [
        (30, 4, 0.8, 100, 5, 1),
        (60, 3, 0.6, 88, 4, 0.8),
        (90, 2, 0.4, 68, 1, 0.2),
        *((days, 1, 0.2, 8, 0, 0) for days in (120, 150, 180)),
    ],
}

EXPECTED_SCORE_REPORTS = {
    "score_outcomes": [(1, 0.2, 0, 0), (2, 0.5, 0, 0), (3, 0.8, 1, 1), (5, 0.5, 0, 1)],
    "confusion_matrix": [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)],
    "classification_report": [
        ("Not Churned", 2 / 3, 1, 0.8, 2, 0.75),
        ("Churned", 1, 0.5, 2 / 3, 2, 0.75),
        ("macro avg", 5 / 6, 0.75, 11 / 15, 4, 0.75),
        ("weighted avg", 5 / 6, 0.75, 11 / 15, 4, 0.75),
    ],
    "recall_threshold_curve": [
        (0.8, 1, 1, 1, 0.5),
        (0.5, 3, 2, 2 / 3, 1),
        (0.2, 4, 2, 0.5, 1),
    ],
    "risk_tier_backtest": [
        ("Low", 2, 0.2, 0.35, 0.5, 0, 0),
        ("Medium", 1, 0.5, 0.5, 0.5, 1, 1),
        ("High", 1, 0.8, 0.8, 0.8, 1, 1),
    ],
    "score_calibration": [
        (0.2, 1, 0.2, 0, 0.04),
        (0.5, 2, 0.5, 0.5, 0.25),
        (0.8, 1, 0.8, 1, 0.04),
    ],
}

EXPECTED = EXPECTED_AUDITS | EXPECTED_SEGMENTS_AND_VALUE | EXPECTED_CHURN
EXPECTED |= {
    name: [(*RUN, *row) for row in rows]
    for name, rows in EXPECTED_SCORE_REPORTS.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    score_log = [
        {
            "score_id": n,
            "model": "live",
            "scored_at": at(day),
            "customer_id": customer_id,
            "score": score,
        }
        for n, (day, customer_id, score) in enumerate(SCORES)
    ]
    grid = [
        {"grid": "house", "r_score": r, "fm_score": 4, "segment": "Star"}
        for r in (5, 6)
    ]
    folder = tmp_path_factory.mktemp("shop")
    data_dir = write_input_tables(
        folder, invoice_lines=LINES, score_log=score_log, segment_grids=grid
    )

    def run_job(name: str) -> list[tuple]:
        return to_sorted_tuples(all_jobs()[name](spark, data_dir))

    with side_by_side({name: partial(run_job, name) for name in EXPECTED}) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(results, name):
    for row, expected in zip(
        results[name].result(), sort_nulls_first(EXPECTED[name]), strict=True
    ):
        assert list(row) == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected
        ]


def test_cancellation_matching_breaks_timestamp_ties_by_max_invoice(spark, tmp_path):
    purchases = [
        make_line(1, "10", 1),
        make_line(1, "9", 1),
        make_line(1, "99", 1, 0),
        make_line(1, "999", 1.001),
    ]
    cancellations = [make_line(1, "C1", 1, -1), make_line(1, "C1", 5, -1)]
    data_dir = write_input_tables(tmp_path, invoice_lines=purchases + cancellations)
    matches = all_jobs()["cancellation_matching"](spark, data_dir)
    assert to_sorted_tuples(matches) == [(1, "C1", "10001", at(1), -2, "9", at(1), 0)]
