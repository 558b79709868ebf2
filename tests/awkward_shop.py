"""Synthetic retail dataset of edge cases that the schemas allow. The corrupt text is deliberate.

The data is skewed: one customer has a third of the lines, many of them duplicates or on a single
invoice. Timestamps fall on and near the 30- and 90-day boundaries and inside a DST gap. IDs and
amounts reach the limits of their types, and every nullable column contains nulls.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.building import HEADER, at, make_export_row, make_line, write_input_tables

RESELLER = 7
LAST_DAY_OFFSET = 450

_CUSTOMERS = [*range(-3, 60), 999, 1000, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
_STOCK_CODES = [
    *map(str, range(10001, 10009)),
    "10001a",
    "10001\n",
    "١٢٣٤٥",
    "m",
    "M",
    "POST ",
    "",
]
_DESCRIPTIONS = ["MUG"] * 6 + [
    "",
    " MUG ",
    "CAFÉ",
    "CAFE\u0301",
    'A, "B" \\',
    "A\rB",
    "x" * 5000,
]
_DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
_MALFORMED_RECORDS = [
    HEADER,
    "",
    ",,,,,,,",
    "end of page",
    '1,10001,"OPEN,1,2023-01-01 12:00:00,1.00,1,X',
    "1,10001,MUG,2147483648,2023-01-01 12:00:00,1.00,1,X",
    "1,10001,MUG,1,2023-02-29 12:00:00,1.00,1,X",
    '1,10001,MUG,1,2023-01-01 12:00:00,"2,40",1,X',
    "1,10001,MUG,1,2023-01-01 12:00:00,1.00,1.5,X",
]


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write all five input tables and return the data directory."""
    rng = Random(seed)
    invoice_lines = (
        _generate_lines(rng, _CUSTOMERS, range(0, LAST_DAY_OFFSET + 1, 30), orders=260)
        + _generate_extreme_lines()
    )
    rng.shuffle(invoice_lines)
    return write_input_tables(
        data_dir,
        invoice_lines=invoice_lines,
        invoice_feed=_feed(rng, invoice_lines),
        invoice_exports=_generate_exports(rng, invoice_lines),
        score_log=_generate_scores(rng),
        segment_grids=[
            {"grid": "club", "r_score": 5, "fm_score": 5, "segment": "Première"},
            {"grid": "Club", "r_score": 1, "fm_score": 1, "segment": ""},
            {"grid": "retired", "r_score": 6, "fm_score": 0, "segment": "Nobody"},
        ],
    )


def _generate_lines(
    rng: Random, customer_ids: list[int], days: range, orders: int
) -> list[dict]:
    lines = []
    for _ in range(orders):
        customer_id = RESELLER if rng.random() < 0.25 else rng.choice(customer_ids)
        prefix = rng.choice(["", "", "", "", "", "C", "c", " C"])
        invoice = f"{prefix}{rng.randrange(400)}"
        day = rng.choice(days)
        for _ in range(rng.randint(1, 4)):
            offset_us = rng.choice([0, 0, 0, 1, 60_000_000, 86_400_000_000])
            row = make_line(
                customer_id,
                invoice,
                quantity=rng.choice([0, 1, 1, 2, 6, 12]) * (-1 if prefix else 1),
                price=rng.choice(
                    ["2.5", "2.5", "5", "0.001", "9.995", "0.05", "0", "-1"]
                ),
                invoice_ts=at(day) - timedelta(microseconds=offset_us),
                stock_code=rng.choice(_STOCK_CODES),
                description=rng.choice(_DESCRIPTIONS),
            )
            if rng.random() < 0.2:
                row[rng.choice([name for name in row if name != "invoice_ts"])] = None
            lines += [row] * rng.choice([1, 1, 1, 1, 2])
    return lines


def _generate_extreme_lines() -> list[dict]:
    return [
        *[make_line(RESELLER, "500", day=90)] * 80,
        *[make_line(RESELLER, "501", day=120, description=str(i)) for i in range(60)],
        make_line(RESELLER, "502", day=LAST_DAY_OFFSET),
        make_line(70, "503", invoice_ts=_DST_GAP_TIMESTAMP),
        make_line(70, "504", invoice_ts=_DST_GAP_TIMESTAMP + timedelta(days=30)),
        make_line(
            71,
            "505",
            day=LAST_DAY_OFFSET + 40,
            quantity=2**31 - 1,
            price="999999999.999",
        ),
        make_line(72, "506", quantity=1000),
        make_line(73, "507", quantity=1001),
        make_line(74, "508", quantity=3000, price="0.01"),
        make_line(74, "C509", day=31, quantity=-1, price="100"),
        make_line(75, "510", quantity=3, price="0.1"),
        make_line(75, "C511", day=200, quantity=-1, price="0.3"),
        make_line(76, None, quantity=0, stock_code=None),
        make_line(77, None, quantity=1),
        make_line(78, "", quantity=None),
        make_line(None, "512", day=-70),
    ]


def _feed(rng: Random, invoice_lines: list[dict]) -> list[dict]:
    feed_lines = _generate_lines(
        rng,
        [*_CUSTOMERS, 80, 81],
        range(LAST_DAY_OFFSET - 60, LAST_DAY_OFFSET + 61, 30),
        90,
    )
    feed_lines += rng.sample(invoice_lines, 40) + rng.sample(feed_lines, 40)
    feed_lines += [
        make_line(72, "506", description="ONE MORE"),
        make_line(73, "600", day=LAST_DAY_OFFSET + 1),
    ]
    week = timedelta(days=7)
    delays = [
        timedelta(0),
        timedelta(hours=1),
        week,
        week + timedelta(seconds=1),
        9 * week,
        -week,
    ]
    feed_ids = rng.sample(range(10_000), len(feed_lines))
    return [
        {
            "feed_id": feed_id,
            "arrived_at": row["invoice_ts"] + rng.choice(delays),
            **row,
        }
        for feed_id, row in zip(feed_ids, feed_lines)
    ]


def _generate_exports(rng: Random, invoice_lines: list[dict]) -> list[dict]:
    records = _MALFORMED_RECORDS * 2
    for row in invoice_lines:
        fields = {**row, "invoice_ts": row["invoice_ts"].replace(microsecond=0)}
        if row["customer_id"] is not None and rng.random() < 0.5:
            fields["customer_id"] = f"{row['customer_id']}.0"
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields.values())
        records.append(
            buffer.getvalue()[:-2].encode("latin-1", "replace").decode("latin-1")
        )
    rng.shuffle(records)
    first_csv = "\r\n".join([HEADER, *records[:300]])
    file_contents = [
        first_csv,
        "",
        HEADER,
        "\n".join([HEADER, *records[300:], ""]),
        first_csv,
    ]
    return [
        make_export_row(file_id, text) for file_id, text in enumerate(file_contents)
    ]


def _generate_scores(rng: Random) -> list[dict]:
    run_timestamps = [
        at(day) for day in (60, 195, LAST_DAY_OFFSET - 90, LAST_DAY_OFFSET)
    ]
    run_timestamps.append(at(LAST_DAY_OFFSET - 90) + timedelta(seconds=1))
    edge_case_scores = [0.0, 0.125, 0.5, 1.0, -1.0, 37.0, float("nan"), None]
    entries = [
        {
            "score_id": score_id,
            "model": rng.choice(["live", "live", "Live", "trial"]),
            "scored_at": rng.choice(run_timestamps),
            "customer_id": rng.choice([*_CUSTOMERS, 73, 12345]),
            "score": (
                rng.choice(edge_case_scores) if rng.random() < 0.5 else rng.random()
            ),
        }
        for score_id in range(900)
    ]
    entries.append(
        {**entries[0], "score_id": 900, "model": "lone", "customer_id": RESELLER}
    )
    entries[-1].update(scored_at=run_timestamps[1], score=0.3)
    return entries + entries[:20]
