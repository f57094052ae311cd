"""Fixed schemas of the inputs and of the stored assets."""

from pyspark.sql import types as T

# Fields of one track element inside a playlist, as read from slice files.
TRACK_FIELDS = ("track_uri", "artist_name", "track_name", "album_name", "album_uri", "artist_uri")

TRACK_STRUCT = T.StructType([T.StructField(name, T.StringType()) for name in TRACK_FIELDS])

PLAYLIST_STRUCT = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("tracks", T.ArrayType(TRACK_STRUCT)),
    ]
)

# Read schema of one slice document {"playlists": [...]}. Everything else in a
# real slice file (info block, playlist names, counts, durations) is ignored.
SLICE_SCHEMA = T.StructType([T.StructField("playlists", T.ArrayType(PLAYLIST_STRUCT))])

# Columns of the tracks fact table, in stored order.
TRACKS_COLUMNS = (
    "slice_id",
    "pid",
    "playlist_id",
    "pos",
    "track_uri",
    "artist_name",
    "track_name",
    "album_name",
    "album_uri",
    "artist_uri",
    "track_id_int",
    "album_id_int",
    "artist_id_int",
)

# The same without the three hash columns.
TRACKS_BASE_COLUMNS = TRACKS_COLUMNS[:-3]

RECOMMENDATION_COLUMNS = ("rank", "track_uri", "track_name", "artist_name", "count", "score")

# Read schema of a landed slice table file: the slice name, pid and the fixed
# track fields (other columns and track fields are pruned at the scan).
LANDED_SLICE_SCHEMA = T.StructType(
    [
        T.StructField("slice_file", T.StringType()),
        T.StructField("pid", T.IntegerType()),
        T.StructField("tracks", T.ArrayType(TRACK_STRUCT)),
    ]
)

# Schema of the lookup and recommendation call log.
CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seeds", T.ArrayType(T.StringType())),
        T.StructField("q", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("result_limit", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
    ]
)
