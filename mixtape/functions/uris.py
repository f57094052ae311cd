"""URI cleaning and hashing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAMESPACE = "spotify"


def uri_prefix(kind: str, namespace: str = NAMESPACE) -> str:
    """The URI prefix of one entity kind, e.g. ``spotify:track:``."""
    return f"{namespace}:{kind}:"


def strip_prefix(col: Column | str, kind: str, namespace: str = NAMESPACE) -> Column:
    """Remove every occurrence of the kind's prefix (case-sensitive); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(uri_prefix(kind, namespace)), F.lit(""))


def normalize_seed(col: Column | str, namespace: str = NAMESPACE) -> Column:
    """Remove one leading track prefix from a seed URI, nothing else.

    A doubled prefix keeps its second copy and padding spaces are kept,
    because seeds are matched exactly against stored track URIs.
    """
    c = F.col(col) if isinstance(col, str) else col
    prefix = uri_prefix("track", namespace)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def hash_id(col: Column | str) -> Column:
    """Signed 32-bit Murmur3 (seed 42) of a value; null hashes to 42.

    Hash ids may collide and are stored for compatibility only, never joined on.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hash(c)
