"""Text expressions used by the cleaning steps.

All are built from Spark SQL built-ins and stay inside generated code, except
:func:`title_case`, whose per-piece capitalisation runs as a higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Splits a text into maximal runs of letters and maximal runs of non-letters.
_LETTER_RUNS = r"\p{L}+|\P{L}+"
# Texts in which a word can only start after a space.
_PLAIN_WORDS = "^[A-Za-z ]*$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces too).

    Spark's plain ``trim`` removes only the ASCII space, so the full White_Space
    set is passed as the trim characters. Null stays null.
    """
    return F.trim(c, F.lit(UNICODE_WHITESPACE))


def title_case(c: Column) -> Column:
    """Capitalise each maximal run of letters and lower-case the rest of the run.

    Digits, punctuation and spaces are kept and each start a new word, so
    ``o'neil-smith`` gives ``O'Neil-Smith`` and ``9th co`` gives ``9Th Co``.
    Spark's ``initcap`` only starts a word after a space, so the text is split
    into letter and non-letter runs and each run is capitalised on its own. Most names
    are plain words and spaces; ``initcap`` gives the same for these in far less time.
    """
    pieces = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c.rlike(_PLAIN_WORDS), F.initcap(c))
        .otherwise(F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))
    )


def space_title_case(c: Column) -> Column:
    """Capitalise the first character after each space and lower-case the rest.

    This is the rule of Spark's ``initcap``; it differs from :func:`title_case`
    after punctuation and digits.
    """
    return F.initcap(c)


def clean_name(c: Column) -> Column:
    """Strip outer whitespace and title-case: the standard form of merchant and category."""
    return title_case(strip_whitespace(c))


def normalize_status(c: Column) -> Column:
    """Strip outer whitespace and lower-case a status."""
    return F.lower(strip_whitespace(c))


def normalize_currency(c: Column) -> Column:
    """Strip outer whitespace and upper-case a currency code."""
    return F.upper(strip_whitespace(c))
