"""Small typed helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column


def try_cast(col: Column, data_type: str) -> Column:
    """Cast that yields null instead of failing on text that does not parse."""
    return col.try_cast(data_type)


def at(array, index) -> Column:
    """Element ``index`` (1-based, negative from the end) of an array; null when out of range."""
    from pyspark.sql import functions as F

    if isinstance(array, str):
        array = F.col(array)
    if isinstance(index, int):
        index = F.lit(index)
    return F.try_element_at(array, index)
