"""Scalar column helpers for census text.

Every helper returns a native Spark ``Column``: parsing and arithmetic run
inside whole-stage code generation, with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A decimal number after commas became dots: optional sign, digits with an
# optional dot fraction (or a bare fraction), optional exponent. Surrounding
# blanks are tolerated, as the engine's own numeric casts do.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnLike) -> Column:
    """The empty string becomes null; whitespace is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def or_default(c: ColumnLike, label: str) -> Column:
    """A null or empty value becomes ``label``."""
    return F.coalesce(blank_to_null(c), F.lit(label))


def composite_key(*parts: ColumnLike, sep: str = "|") -> Column:
    """Joins already-defaulted codes with a separator (null if any part is)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.concat(*pieces)


def as_code(value) -> Column:
    """A code as text: columns are cast, Python numbers keep their digits only."""
    if isinstance(value, Column):
        return value.cast("string")
    if isinstance(value, str):
        return F.lit(value)
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"a code must be text or a whole number, got {value!r}")
    return F.lit(str(value))


def parse_count(c: ColumnLike) -> Column:
    """Census count text to a 64-bit integer, or null.

    Whole numbers parse directly. Decimal and exponent forms ('12.0',
    '12.5', '1e2') go through an exact decimal and round half away from
    zero. Anything else ('X', '1.234,5') gives null, never an error.
    """
    text = blank_to_null(c)
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_decimal(c: ColumnLike) -> Column:
    """Decimal-comma text to a double, or null.

    Every comma becomes a dot; the result must then read as a plain number
    (sign, dot fraction, exponent). Thousands separators are not understood,
    so '1.234,5' gives null and '1.234' gives 1.234.
    """
    text = F.replace(blank_to_null(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def safe_ratio(a: ColumnLike, b: ColumnLike) -> Column:
    """a / b as doubles; null when b is zero or either side is null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_to(c: ColumnLike, digits: int) -> Column:
    """Rounds a double to ``digits`` places, halves away from zero.

    The value is scaled first and rounded to a whole number, so the decision
    is taken on the scaled double itself: 1.005 at two places gives 1.0,
    because 1.005 * 100 lies just below 100.5.
    """
    scale = float(10**digits)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)
