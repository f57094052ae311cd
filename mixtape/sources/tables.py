"""Landed input tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixtape.sources.slices import entries_from_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist entries of the landed ``slice_playlists`` table."""
    return entries_from_table(read_table(spark, data_dir, "slice_playlists"))
