"""Date expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"


def _shape(date_format: str) -> str:
    """A pattern for texts that have exactly the digits and separators of a date format."""
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]+", date_format)
    return "^" + "".join(f"[0-9]{{{len(p)}}}" if p[0].isalpha() else re.escape(p) for p in parts) + "$"


def parse_date(c: Column, formats: Sequence[str] = (ISO_DATE,), strict: bool = False) -> Column:
    """Read text as a DATE by the first of ``formats`` that fits; null stays null.

    Formats are numeric, such as ``yyyy-MM-dd`` or ``MM/dd/yyyy``, and a text must have all
    their digits. Text of another shape, or an impossible day such as ``2024-02-30``, gives
    null; with ``strict=True`` it fails the query instead, naming the value.
    """
    parsed = F.coalesce(*[F.when(c.rlike(_shape(f)), F.try_to_date(c, f)) for f in formats])
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable date: "), c)),
    ).otherwise(parsed)


def parse_iso_date(c: Column, strict: bool = False) -> Column:
    """Read ``YYYY-MM-DD`` text as a DATE, see :func:`parse_date`."""
    return parse_date(c, (ISO_DATE,), strict)


def date_parts(date_col: Column) -> dict[str, Column]:
    """Calendar year, month and quarter of a date, null with the date."""
    return {
        "transaction_year": F.year(date_col),
        "transaction_month": F.month(date_col),
        "transaction_quarter": F.quarter(date_col),
    }
