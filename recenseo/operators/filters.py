"""Row filters and dictionary-driven projections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.functions.columns import as_code, blank_to_null, parse_count, parse_decimal

_PARSERS = {
    "inteiro": parse_count,
    "decimal_virgula": parse_decimal,
    "texto": lambda c: F.col(c) if isinstance(c, str) else c,
}


def filter_territory(df: DataFrame, code, col: str = "CD_MUN") -> DataFrame:
    """Rows whose code equals ``code`` as exact text.

    A plain equality on a string column, so Parquet scans receive it as a
    pushed filter and skip row groups whose statistics exclude the code.
    """
    return df.where(F.col(col) == as_code(code))


def require_key(df: DataFrame, col: str) -> DataFrame:
    """Drops rows whose key is null or the empty string (whitespace is kept)."""
    return df.where(blank_to_null(col).isNotNull())


def require_positive(df: DataFrame, *cols: str) -> DataFrame:
    """Keeps rows where every listed measure is above zero; nulls fail."""
    cond: Column | None = None
    for c in cols:
        term = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def parser_for(kind: str):
    """Column parser for a dictionary type: 'texto', 'inteiro' or 'decimal_virgula'."""
    try:
        return _PARSERS[kind]
    except KeyError:
        raise ValueError(f"unknown variable type {kind!r}") from None


def project_variables(
    df: DataFrame,
    key: tuple[str, str] | None,
    variables: Iterable[tuple[str, str, str]],
    keep: Iterable[str] = (),
) -> DataFrame:
    """One ``select``: the key (source, target), then each (target, source, kind) parsed.

    Raw columns not named by the dictionary are dropped, so the scan reads
    only the listed ones. ``keep`` names columns passed through at the end.
    """
    cols = []
    if key is not None:
        cols.append(F.col(key[0]).alias(key[1]))
    for target, source, kind in variables:
        cols.append(parser_for(kind)(source).alias(target))
    cols.extend(F.col(c) for c in keep)
    return df.select(*cols)
