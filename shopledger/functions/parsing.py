"""Column expressions that turn shop-typed text into typed values.

Every raw business field lands as text exactly as someone typed it. These
helpers are plain Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# Values that mean "nothing was entered", compared exactly (case and spaces matter).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)

# Each pattern ends where the text ends: ``$`` alone would allow a last line break.
_END = "$(?!(?s:.))"
# A plain decimal numeral: optional sign, digits with an optional fraction, optional exponent.
_NUMERAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?" + _END
# A numeral whose digits are all zero: zero whatever its exponent.
_ZERO = "^[+-]?(0+([.]0*)?|[.]0+)([eE][+-]?[0-9]+)?" + _END
# An optionally signed whole numeral.
_WHOLE = "^[+-]?[0-9]+" + _END
# An ISO calendar date, optionally followed by a clock time after a space or a 'T'.
_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?" + _END

_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)

# Each helper accepts a column name or a Column. Given a name it builds the expression
# from SQL text, which the JVM parses in one call: the same expression built node by
# node from Python costs dozens of calls, and the cleaners build it for every column of
# every feed.


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """NULL when the text is NULL or one of the missing-value tokens, else the text unchanged."""
    if isinstance(c, str):
        n = _name(c)
        return F.expr(f"CASE WHEN {n} IN ({_TOKENS_SQL}) THEN NULL ELSE {n} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def text_or_null(c: str) -> Column:
    """A column read as text, with the missing-value tokens turned into NULL."""
    n = f"CAST({_name(c)} AS STRING)"
    return F.expr(f"CASE WHEN {n} IN ({_TOKENS_SQL}) THEN NULL ELSE {n} END")


def is_missing(c: Column | str) -> Column:
    """True when the raw text is NULL or a missing-value token (never NULL itself)."""
    if isinstance(c, str):
        n = _name(c)
        return F.expr(f"({n} IS NULL OR {n} IN ({_TOKENS_SQL}))")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def parse_decimal(c: Column | str, scale: int) -> Column:
    """Parse a plain numeral after trimming spaces, rounding half-up to ``scale`` places.

    Thousands separators, currency text, words, infinities and missing-value tokens give
    NULL, and so does a value too large for 18 digits. The parsers take text whose tokens
    may or may not have been nulled already: no token matches their patterns.
    """
    # The decimal cast refuses a zero written with a large exponent (0e125), so zero is
    # recognised by its digits when the cast gives nothing.
    if isinstance(c, str):
        t = f"trim({_name(c)})"
        zero = f"CASE WHEN {t} RLIKE '{_ZERO}' THEN CAST(0 AS DECIMAL(18,{scale})) END"
        return F.expr(
            f"CASE WHEN {t} RLIKE '{_NUMERAL}' THEN coalesce(TRY_CAST({t} AS DECIMAL(18,{scale})), {zero}) END"
        )
    t = F.trim(c)
    zero = F.when(t.rlike(_ZERO), F.lit(0).cast(DecimalType(18, scale)))
    return F.when(t.rlike(_NUMERAL), F.coalesce(t.try_cast(DecimalType(18, scale)), zero))


def parse_money(c: Column | str) -> Column:
    return parse_decimal(c, 2)


def parse_quantity(c: Column | str) -> Column:
    return parse_decimal(c, 3)


def parse_whole(c: Column | str) -> Column:
    """Parse an optionally signed whole numeral after trimming spaces into a bigint."""
    if isinstance(c, str):
        t = f"trim({_name(c)})"
        return F.expr(f"CASE WHEN {t} RLIKE '{_WHOLE}' THEN TRY_CAST({t} AS BIGINT) END")
    t = F.trim(c)
    return F.when(t.rlike(_WHOLE), t.try_cast(LongType()))


def parse_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional `` HH:mm:ss`` / ``THH:mm:ss`` suffix into a date.

    The time part is dropped. Impossible dates (``2025-02-30``), other layouts
    (``31/12/2025``, ``20250105``) and words give NULL. The pattern fixes the layout, so
    the plain date cast (which checks the calendar) is enough to read it.
    """
    if isinstance(c, str):
        n = _name(c)
        return F.expr(f"CASE WHEN {n} RLIKE '{_ISO_DATE}' THEN TRY_CAST(substring({n}, 1, 10) AS DATE) END")
    return F.when(c.rlike(_ISO_DATE), F.substring(c, 1, 10).try_cast("date"))
