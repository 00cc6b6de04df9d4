"""Parse landed CSV files, held as one row per physical line, into typed raw rows.

The input has one row per line: ``file_name``, ``batch_date``, ``line_no`` (1-based,
line 1 is the header) and ``line``. Every file is read by its own header:

* one trailing carriage return is dropped from every line, and a byte-order mark
  from line 1;
* the header names are matched exactly, case included; a file lacking any of the
  nine raw columns is rejected whole (``missing_columns``);
* blank data lines are skipped; each other line is split by CSV rules (quoted
  fields, a doubled quote inside quotes meaning one quote) and rejected when its
  field count differs from the header's (``field_count``);
* fields go to columns by header name and extra columns are dropped; the tokens
  in :data:`ledgerflow.settings.NULL_TOKENS` become null;
* ``amount`` and ``fee_amount`` become DECIMAL(18,2), rounded half away from zero;
  a value that is not a number rejects the line (``bad_number``). Other values
  stay text, untrimmed.

Each line is parsed independently with built-in expressions. The only shuffle is
the join of data lines to their file's header row; with one header row per file
that side is small, and adaptive execution broadcasts it when it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import settings
from ledgerflow.functions.text import strip_whitespace
from ledgerflow.schema import MONEY, RAW_COLUMNS, RAW_LINE_COLUMNS, REQUIRED_COLUMNS

MONEY_COLUMNS = ("amount", "fee_amount")

# A comma and the field after it. A quote is special only where a field begins; such a
# field goes on past commas to its closing quote, or to the end of the line.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*|$)|[^,]*)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)'
# Plain decimal numbers, optionally signed, with or without thousands separators.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
_BOM = "\ufeff"

REASON_MISSING = "missing_columns"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"


def line_text(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return, and without a BOM on line 1."""
    text = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, f"^{_BOM}", "")).otherwise(text)


def split_fields(text: Column) -> Column:
    """Split one CSV line into its unquoted fields (an array of strings).

    Lines without a double quote, the common case, are split on every comma; only
    lines holding a quote take the quote-aware pattern and the unquoting step.
    """

    def unquote_one(f: Column) -> Column:
        inner = F.regexp_extract(f, _QUOTED, 1)
        after = F.substring(f, F.char_length(inner) + F.lit(3), F.char_length(f))
        return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(f)

    plain = F.split(text, ",", -1)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), unquote_one)
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(plain)


def null_token(value: Column, tokens: tuple[str, ...] = settings.NULL_TOKENS) -> Column:
    """Null when ``value`` is one of the missing-value tokens, else the value."""
    return F.when(value.isin(*tokens), F.lit(None)).otherwise(value)


def is_number(value: Column) -> Column:
    """True for plain or thousands-grouped decimal text, outer whitespace allowed."""
    v = strip_whitespace(value)
    return v.rlike(_PLAIN_NUMBER) | v.rlike(_GROUPED_NUMBER)


def to_money(value: Column) -> Column:
    """Numeric text to DECIMAL(18,2), rounded half away from zero; null if it does not fit."""
    digits = F.regexp_replace(strip_whitespace(value), ",", "")
    return digits.try_cast(MONEY)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, the raw columns it lacks, their positions.

    Positions are found once per file here, so each data line only indexes into
    its fields.
    """
    first = lines.where(F.col("line_no") == 1)
    names = split_fields(line_text(F.col("line"), F.col("line_no")))
    return (
        first.select("file_name", names.alias("header"))
        .withColumn(
            "missing",
            F.filter(
                F.array(*[F.lit(c) for c in RAW_COLUMNS]),
                lambda c: ~F.array_contains(F.col("header"), c),
            ),
        )
        .withColumns(
            {f"__pos_{c}": F.array_position(F.col("header"), c).cast("int") for c in RAW_COLUMNS}
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its parsed raw columns and a rejection reason.

    ``reason`` is null for an accepted line. Also keeps ``line`` as stored.
    """
    text = line_text(F.col("line"), F.col("line_no"))
    data = (
        lines.where(F.col("line_no") > 1)
        .withColumn("__text", text)
        .where(F.col("__text") != "")
        .withColumn("__fields", split_fields(F.col("__text")))
    )
    joined = data.join(headers(lines), "file_name", "left")
    picked = joined.withColumns(
        {
            f"__r_{c}": F.when(
                F.col(f"__pos_{c}") > 0, F.try_element_at(F.col("__fields"), F.col(f"__pos_{c}"))
            )
            for c in RAW_COLUMNS
        }
    )
    with_values = picked.withColumns({f"__v_{c}": null_token(F.col(f"__r_{c}")) for c in RAW_COLUMNS})
    # Money is parsed once per value; the checks and the typed columns reuse it.
    with_money = with_values.withColumns(
        {
            f"__m_{c}": F.when(is_number(F.col(f"__v_{c}")), to_money(F.col(f"__v_{c}")))
            for c in MONEY_COLUMNS
        }
    )
    bad_number = F.lit(False)
    for c in MONEY_COLUMNS:
        bad_number = bad_number | (F.col(f"__v_{c}").isNotNull() & F.col(f"__m_{c}").isNull())
    reason = (
        F.when(F.col("header").isNull() | (F.size("missing") > 0), F.lit(REASON_MISSING))
        .when(F.size("__fields") != F.size("header"), F.lit(REASON_FIELD_COUNT))
        .when(bad_number, F.lit(REASON_BAD_NUMBER))
    )
    typed = {
        c: (F.col(f"__m_{c}") if c in MONEY_COLUMNS else F.col(f"__v_{c}")) for c in RAW_COLUMNS
    }
    return with_money.select(
        *[typed[c].alias(c) for c in RAW_COLUMNS],
        "batch_date",
        "file_name",
        "line_no",
        reason.alias("reason"),
        "line",
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The typed raw rows of the accepted lines."""
    return classified.where(F.col("reason").isNull()).select(*RAW_LINE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected data lines with their reason and text as stored."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def landing_csv_ingest(lines: DataFrame) -> DataFrame:
    """Typed raw rows of every accepted landed line."""
    return accepted_rows(classify_lines(lines))


def landing_bad_lines(lines: DataFrame) -> DataFrame:
    """Every landed data line that ingestion rejects, with the reason."""
    return rejected_lines(classify_lines(lines))


def csv_scan(lines: DataFrame, file_name: str) -> DataFrame:
    """Typed raw rows of one landed file; none for a rejected or absent file."""
    return landing_csv_ingest(lines.where(F.col("file_name") == file_name))


def run_date_scan(lines: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Typed raw rows of every landed file of one run date."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return landing_csv_ingest(lines.where(F.col("batch_date") == F.lit(run_date)))


def validate_headers(lines: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: the required names its header lacks (in order of ``required``) and validity."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(line_text(F.col("line"), F.col("line_no"))).alias("header")
    )
    missing = F.filter(
        F.array(*[F.lit(c) for c in required]),
        lambda c: ~F.array_contains(F.col("header"), c),
    )
    return first.select("file_name", missing.alias("missing")).withColumn(
        "valid", F.size("missing") == 0
    )


def require_valid_headers(report: DataFrame) -> None:
    """Raise one ``ValueError`` naming every file with missing columns, and the columns.

    Only the invalid files reach the driver.
    """
    bad = report.where(~F.col("valid")).select("file_name", "missing").collect()
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in bad)
        raise ValueError(f"missing required columns: {detail}")
