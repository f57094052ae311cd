"""Adding result columns to tables whose own columns may have any name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_columns(docs: DataFrame, replaced: Mapping[str, str] | tuple[str, ...]) -> list[Column]:
    """The columns of a table packed as ``row``, but for those that results replace."""
    taken = {name.lower() for name in replaced}
    return [F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() not in taken]


def with_results(docs: DataFrame, found: Column, names: Mapping[str, str]) -> DataFrame:
    """Add fields of the struct ``found`` under new names, replacing columns with these names."""
    packed = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return packed.select(*held_columns(docs, names), *(F.col("found").getField(field).alias(name) for name, field in names.items()))
