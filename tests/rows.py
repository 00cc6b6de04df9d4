"""Small hand-built inputs for the tests.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.schema import FACT_SCHEMA, RAW_LINE_SCHEMA, STAGED_SCHEMA

D = Decimal
RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def raw_line(
    tid,
    amount="100.00",
    status="completed",
    merchant="acme co",
    category="Wire Transfer",
    date="2024-01-15",
    currency="usd",
    account="ACC1",
    fee="1.00",
    batch=dt.date(2024, 7, 1),
    file="in_a.csv",
    line=2,
):
    return (
        tid,
        date,
        merchant,
        category,
        None if amount is None else D(amount),
        currency,
        status,
        account,
        None if fee is None else D(fee),
        batch,
        file,
        line,
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def fact_row(
    tid,
    amount="100.00",
    date=dt.date(2024, 1, 15),
    merchant="Acme Co",
    category="Wire Transfer",
    fee="1.00",
    large=None,
    processed=dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc),
    currency="USD",
    account="ACC1",
):
    amt = D(amount)
    fee_d = None if fee is None else D(fee)
    return (
        tid,
        date,
        merchant,
        category,
        amt,
        currency,
        "completed",
        account,
        fee_d,
        None if fee_d is None else amt - fee_d,
        large if large is not None else int(amt >= D("50000")),
        None if date is None else date.year,
        None if date is None else date.month,
        None if date is None else (date.month - 1) // 3 + 1,
        processed,
    )


def fact_frame(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def staged_frame(spark, rows):
    """rows: (stage_seq, batch_date, fact_row)."""
    return spark.createDataFrame([(s, b, *f) for s, b, f in rows], STAGED_SCHEMA)


# Made-up rows: three that cleaning keeps, one without an amount's worth, one not completed.
def sample_rows():
    return [
        raw_line("P10", "240.50", merchant="brightwater mills", category="Card Payment",
                 date="2024-02-29", fee="1.25", line=2),
        raw_line("P11", "61200.00", merchant="orla & finch", category="International",
                 date="2024-08-09", currency="chf", fee="30.60", line=3),
        raw_line("P12", "79.90", merchant=None, category="internal  transfer",
                 date="2024-11-30", currency="gbp", fee=None, line=4),
        raw_line("P13", "0.00", merchant="kestrel freight", line=5),
        raw_line("P14", "410.00", status="pending", merchant="tamsin print", line=6),
    ]
