"""Playlist titles, compared without regard to case and stray spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_title(name: Column | str) -> Column:
    """A name in lower case, without spaces at its ends, runs of spaces made one; null stays null."""
    c = F.col(name) if isinstance(name, str) else name
    return F.trim(F.regexp_replace(F.lower(c), " +", " "))
