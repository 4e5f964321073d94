"""Set operations over same-shaped results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(frames: Mapping[str, DataFrame], tag_col: str = "tabela", tag_first: bool = True) -> DataFrame:
    """UNION ALL of same-shaped frames, each labelled with its name; duplicates stay.

    Columns are matched by name. A plain union concatenates partitions and
    never shuffles.
    """
    out: DataFrame | None = None
    for name, df in frames.items():
        cols = [F.lit(name).alias(tag_col), *[F.col(c) for c in df.columns]]
        tagged = df.select(*cols) if tag_first else df.select(*cols[1:], cols[0])
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("tagged_union needs at least one frame")
    return out
