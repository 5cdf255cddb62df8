"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_row(df: DataFrame) -> DataFrame:
    """``df`` with all its columns in one struct ``row``, so that added columns cannot clash with them."""
    return df.select(F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row"))


def with_added(df: DataFrame, names: list[str], added: dict[str, object]) -> DataFrame:
    """The columns ``names`` of ``row``, then ``added``; an added column replaces one of the same name."""
    taken = {name.lower() for name in added}
    kept = [F.col("row").getField(name).alias(name) for name in names if name.lower() not in taken]
    return df.select(*kept, *(column.alias(name) for name, column in added.items()))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)
