"""Contiguous row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order, each partition is sorted
and written to the shared checkpoint folder (so the numbering is fixed even
if an executor is lost and work is retried), partition sizes are summed into
offsets, and each row gets ``offset + position in its partition``. The offset
table has one row per partition, a bound set by the caller, not by the data,
so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixtape.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions_for(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: 0..n-1 following ``order`` (ascending columns as given).

    When ``order`` is a total order the index is fully deterministic; rows that
    tie on every order column may swap numbers between runs.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions_for(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(index_col, (F.col("_offset") + local).cast("long"))
        .drop("_mid", "_part", "_offset")
    )


def dense_ids(
    keys: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Zero-based contiguous ids for distinct keys, ascending in ``order``.

    ``keys`` must already be distinct on the order columns, which makes the
    ids the same as a global ``dense_rank() - 1`` and independent of input
    partitioning.
    """
    return with_row_index(keys, order, id_col, num_partitions)


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], size_col: str, total_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``total_col``: the sum of ``size_col`` over all rows before, following ``order``.

    Works like :func:`with_row_index`: sums within range partitions, plus one
    offset for each of them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_partitions_for(df, num_partitions), *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part").agg(F.sum(size_col).alias("_sum"))
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    own = F.coalesce(F.sum(size_col).over(within), F.lit(0))
    return ranged.withColumn("_own", own).join(F.broadcast(offsets), "_part").withColumn(
        total_col, (F.col("_offset") + F.col("_own")).cast("long")
    ).drop("_part", "_own", "_offset")
