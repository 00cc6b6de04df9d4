"""The cleaning chain: dedupe, amount check, fill, standardise, status filter, enrich.

Each step is a function from DataFrame to DataFrame, so a job chains them with
``DataFrame.transform``. The order of the steps is part of the result: dedupe comes
first, so an id whose first line is negative or pending is dropped even when a
later line would pass; filling comes before stripping, so a merchant of only spaces
ends up empty rather than the placeholder; and status is normalised before it is
filtered, so `` Completed `` survives.

Only dedupe shuffles. It keeps the first row per id with ``row_number() == 1``,
which Spark plans as a partial per-partition group limit before the exchange and a
final one after it, so a hot id (null ids form one id) is reduced to one row per
map partition before it reaches the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import settings
from ledgerflow.functions.dates import ISO_DATE, date_parts, parse_date, parse_iso_date
from ledgerflow.functions.money import net_amount
from ledgerflow.functions.text import (
    clean_name,
    normalize_currency,
    normalize_status,
)
from ledgerflow.schema import ARRIVAL_ORDER, conform_to_fact

KEY = "transaction_id"


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_first())
    return out


def keep_one_per_key(
    df: DataFrame,
    key: str = KEY,
    order: Sequence[str | Column] = ARRIVAL_ORDER,
    last: bool = False,
) -> DataFrame:
    """One row per ``key`` (null keys forming one key): the first, or last, by ``order``."""
    w = Window.partitionBy(key).orderBy(*_order(order, descending=last))
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def dedupe_keep_first(
    df: DataFrame, key: str = KEY, order: Sequence[str | Column] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first arriving row of each transaction id; all columns unchanged."""
    return keep_one_per_key(df, key, order, last=False)


def latest_row_per_id(
    df: DataFrame, key: str = KEY, order: Sequence[str | Column] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the last arriving row of each transaction id, so later corrections win."""
    return keep_one_per_key(df, key, order, last=True)


def dedupe_any(df: DataFrame, key: str = KEY) -> DataFrame:
    """One arbitrary row per transaction id, null ids forming one id.

    For when the survivor does not matter: an aggregate that combines on the map side.
    """
    return df.dropDuplicates([key])


def remove_invalid_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose amount is greater than zero; null, zero and negative go."""
    return df.where(F.col("amount") > 0)


def impute_missing_values(
    df: DataFrame,
    merchant_fill: str = settings.UNKNOWN_MERCHANT,
    category_fill: str = settings.UNCATEGORIZED,
) -> DataFrame:
    """Fill a null merchant and a null category with fixed placeholders.

    Empty or whitespace-only text is not null and is kept as it is.
    """
    return df.fillna({"merchant": merchant_fill, "category": category_fill})


def standardize_formats(
    df: DataFrame, strict_dates: bool = False, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Normalise the text columns and read the date.

    merchant and category are stripped of outer Unicode whitespace and title-cased
    by letter runs; currency is stripped and upper-cased; status is stripped and
    lower-cased; ``date`` is read by the first of ``date_formats`` that fits, ISO
    ``YYYY-MM-DD`` alone by default. Nulls stay null and whitespace-only text becomes ``''``.
    """
    date_col = F.col("date")
    if not isinstance(df.schema["date"].dataType, T.DateType):
        date_col = parse_date(date_col, date_formats, strict=strict_dates)
    return df.withColumns(
        {
            "date": date_col,
            "merchant": clean_name(F.col("merchant")),
            "category": clean_name(F.col("category")),
            "currency": normalize_currency(F.col("currency")),
            "status": normalize_status(F.col("status")),
        }
    )


def filter_completed(
    df: DataFrame, status: str = settings.COMPLETED_STATUS, normalized: bool = False
) -> DataFrame:
    """Keep rows whose status means completed; all columns unchanged.

    Unless ``normalized`` says the status is already stripped and lower-cased, the
    comparison strips and lower-cases it first. A null status is dropped.
    """
    s = F.col("status") if normalized else normalize_status(F.col("status"))
    return df.where(s == status)


def run_timestamp(run_ts: dt.datetime | str | None) -> Column:
    """A timestamp literal for ``run_ts``; the current time when it is None.

    A naive datetime or text is taken as UTC.
    """
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts).cast(T.TimestampType())


def enrich_transactions(
    df: DataFrame,
    run_ts: dt.datetime | str | None = None,
    threshold: Decimal = settings.LARGE_TRANSACTION_THRESHOLD,
) -> DataFrame:
    """Add net amount, the large-transaction flag, calendar parts and the run time.

    net_amount is amount less fee (null if either is null, possibly negative);
    is_large_transaction is 1 when amount is at least ``threshold`` and 0 otherwise,
    a null amount included; the calendar parts come from ``date`` (text is read as
    ISO) and are null with it; processed_at is ``run_ts`` on every row.
    """
    date_col = F.col("date")
    if not isinstance(df.schema["date"].dataType, T.DateType):
        date_col = parse_iso_date(date_col)
    return df.withColumns(
        {
            "net_amount": net_amount(F.col("amount"), F.col("fee_amount")),
            "is_large_transaction": F.when(F.col("amount") >= F.lit(threshold), 1)
            .otherwise(0)
            .cast("int"),
            **date_parts(date_col),
            "processed_at": run_timestamp(run_ts),
        }
    )


def clean_steps(
    raw: DataFrame,
    run_ts: dt.datetime | str | None = None,
    order: Sequence[str | Column] = ARRIVAL_ORDER,
    threshold: Decimal = settings.LARGE_TRANSACTION_THRESHOLD,
    strict_dates: bool = False,
) -> dict[str, DataFrame]:
    """Each intermediate frame of the cleaning chain, by step name (all lazy)."""
    steps: dict[str, DataFrame] = {"read": raw}
    steps["dedupe"] = dedupe_keep_first(raw, order=order)
    steps["amount"] = remove_invalid_amounts(steps["dedupe"])
    steps["fill"] = impute_missing_values(steps["amount"])
    steps["standardize"] = standardize_formats(steps["fill"], strict_dates=strict_dates)
    steps["status"] = filter_completed(steps["standardize"], normalized=True)
    steps["enrich"] = enrich_transactions(steps["status"], run_ts=run_ts, threshold=threshold)
    return steps


def clean_transactions(
    raw: DataFrame,
    run_ts: dt.datetime | str | None = None,
    order: Sequence[str | Column] = ARRIVAL_ORDER,
    threshold: Decimal = settings.LARGE_TRANSACTION_THRESHOLD,
    strict_dates: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Raw lines to one cleaned, enriched fact row per transaction id.

    Runs dedupe, amount check, fill, standardise, status filter and enrich in that
    order and shapes the result as the fact table stores it (an empty merchant or
    category stored as null), with the columns of the raw line named in ``also``. One
    lazy plan with one shuffle.
    """
    enriched = clean_steps(raw, run_ts, order, threshold, strict_dates)["enrich"]
    return conform_to_fact(enriched, also=also)


def shape_lines(lines: DataFrame, run_ts: dt.datetime | str | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Fact rows from raw lines that are already chosen: filled, standardised and enriched, none dropped."""
    enriched = enrich_transactions(standardize_formats(impute_missing_values(lines)), run_ts=run_ts)
    return conform_to_fact(enriched, also=also)


def surviving_firsts(raw: DataFrame) -> DataFrame:
    """The raw lines that cleaning each run date by itself keeps: one per id and run date at most."""
    first = F.row_number().over(Window.partitionBy(KEY, "batch_date").orderBy("file_name", "line_no"))
    firsts = raw.withColumn("__rank", first).where(F.col("__rank") == 1).drop("__rank")
    return filter_completed(remove_invalid_amounts(firsts))


def replayed_runs(raw: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The fact rows that cleaning and upserting every run date in turn would leave.

    Within a run, the first line of an id counts and may be dropped by a later step; over
    the runs, the latest one whose line survived wins. So two rankings give the result in
    one pass, however many runs there are. Null ids form one id. Both rankings keep one row
    per id and map partition before they shuffle.
    """
    return shape_lines(keep_one_per_key(surviving_firsts(raw), KEY, ["batch_date"], last=True), run_ts)


def latest_line_changes(raw: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """What the last line of each id asks of the fact table: fact rows with a flag ``removed``.

    A line that is no longer completed removes the id; a completed one with a positive
    amount replaces it. Ids whose last line is completed without a valid amount, and null
    ids, ask for nothing.
    """
    last = latest_row_per_id(raw.where(F.col(KEY).isNotNull()))
    removed = ~F.coalesce(normalize_status(F.col("status")) == settings.COMPLETED_STATUS, F.lit(False))
    asked = last.withColumn("removed", removed).where(F.col("removed") | (F.col("amount") > 0))
    return shape_lines(asked, run_ts, also=["removed"])
