"""Joins of wide rows with lists of keys, without shuffling the wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most that a list of keys may take in every executor.
LIST_BYTES = 128 * 1024 * 1024


def key_list(keys: DataFrame, key_bytes: int = 200) -> DataFrame:
    """``keys`` marked for a broadcast if they take no more than ``LIST_BYTES``; they are counted first.

    Joined with it, wide rows stay where they were read. A longer list is left as
    it is, and Spark shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() * key_bytes <= LIST_BYTES else keys
