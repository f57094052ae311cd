"""mixtape: playlist analytics on Apache Spark.

Flattens nested playlist slice files into a track-occurrence fact table,
assigns deterministic dense ids, builds popularity statistics and a sparse
playlist-by-track interaction table, answers ranking, search and paging
lookups, and recommends tracks by popularity and by co-occurrence for any
number of seed sets in one job. Every operator is a function from DataFrames
to DataFrames, so results stay lazy until the caller acts on them.
"""

__version__ = "0.1.0"
