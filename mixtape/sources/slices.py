"""Reading playlist slices.

Slices arrive in three shapes, all reduced to the same *entries* frame
``(slice_id string, pid int, tracks array<struct<...>>)``, one row per
playlist entry as it stands in its slice:

* multi-line JSON files, one slice document per file (:func:`read_slice_files`);
* landed tables with one row per playlist entry (:func:`entries_from_table`);
* JSON documents held as text in a column (:func:`parse_slice_documents`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from mixtape.schemas import PLAYLIST_STRUCT, SLICE_SCHEMA, TRACK_FIELDS, TRACK_STRUCT


def _tracks_projection(tracks: Column) -> Column:
    """Keep only the fixed track fields, in fixed order."""
    return F.transform(
        tracks, lambda t: F.struct(*[t[name].alias(name) for name in TRACK_FIELDS])
    )


def read_slice_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    mode: str = "PERMISSIVE",
    file_name_only: bool = False,
) -> DataFrame:
    """Read slice documents under the fixed schema and explode them to entries.

    Unknown fields are ignored. With the default ``PERMISSIVE`` mode a
    truncated file becomes a null document and yields no entries, and a pid
    that is not an integer reads as null; ``FAILFAST`` raises instead.
    ``slice_id`` is the full file path, or its base name with
    ``file_name_only``, taken from the scan's own metadata so it stays correct
    after any later limit or shuffle.
    """
    raw = (
        spark.read.schema(SLICE_SCHEMA)
        .option("multiLine", True)
        .option("mode", mode)
        .json(list(paths) if not isinstance(paths, str) else paths)
    )
    source = F.col("_metadata.file_name") if file_name_only else F.col("_metadata.file_path")
    return explode_playlists(raw.select(source.alias("slice_id"), "playlists"))


def explode_playlists(slices: DataFrame) -> DataFrame:
    """One row per playlist entry; a null or empty ``playlists`` array yields none."""
    return slices.select("slice_id", F.explode("playlists").alias("p")).select(
        "slice_id", F.col("p.pid").alias("pid"), _tracks_projection(F.col("p.tracks")).alias("tracks")
    )


def entries_from_table(playlists: DataFrame, slice_col: str = "slice_file") -> DataFrame:
    """Entries from a landed table with one row per playlist entry; ``tracks`` keeps its own fields."""
    return playlists.select(F.col(slice_col).alias("slice_id"), F.col("pid").cast("int").alias("pid"), "tracks")


def with_fixed_fields(entries: DataFrame) -> DataFrame:
    """Entries whose tracks hold the six fixed fields only."""
    return entries.select("slice_id", "pid", zipped_fields(TRACK_FIELDS).cast(T.ArrayType(TRACK_STRUCT)).alias("tracks"))


def zipped_fields(names: Sequence[str]) -> Column:
    """The given fields of ``tracks`` as an array of structs; a null array stays null.

    Each field is taken on its own, which lets the Parquet reader skip all
    other nested fields.
    """
    return F.arrays_zip(*(F.col("tracks")[name].alias(name) for name in names))


def is_json(text: Column) -> Column:
    """Whether a text is one valid JSON value, of any size; false for null.

    Placed in an array of its own, a valid value gives exactly one element, and
    placed in an object exactly one entry. Truncated texts give null, and texts
    that go on after the value fail at least one of the two. Single quotes and
    the words NaN and Infinity, which Spark reads by default, are not JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))


def list_slice_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """File listing ``(path, file_name)`` of a folder, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(path)
        .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
    )


def read_first_slice_files(
    spark: SparkSession, path: str, n: int | None, pattern: str = "*.json", mode: str = "PERMISSIVE", file_name_only: bool = False
) -> DataFrame:
    """Entries of the first ``n`` slice files of a folder by name; the other files are listed, but never opened.

    ``None`` or 0 reads all files.
    """
    if not n:
        return read_slice_files(spark, f"{path.rstrip('/')}/{pattern}", mode, file_name_only)
    if n < 0:
        raise ValueError("n must be positive")
    first = list_slice_files(spark, path, pattern).orderBy("file_name", "path").limit(n)
    paths = [row.path for row in first.collect()]
    if not paths:
        raise FileNotFoundError(f"no file {pattern!r} in {path}")
    return read_slice_files(spark, paths, mode, file_name_only)


def first_slice_names(entries: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` distinct slice names in binary order; ``None``/0 keep all.

    The choice depends only on the names, never on row order or partitioning.
    """
    names = entries.select("slice_id").distinct()
    if not n:
        return names
    if n < 0:
        raise ValueError("n must be positive")
    return names.orderBy("slice_id").limit(n)


def limit_slices(entries: DataFrame, n: int | None) -> DataFrame:
    """Keep the entries of the first ``n`` slices by name (all when n is None or 0)."""
    if not n:
        return entries
    return entries.join(first_slice_names(entries, n), "slice_id", "left_semi")


# Document-level schema used when slices are held as JSON text.
DOCUMENT_SCHEMA = SLICE_SCHEMA


def parse_slice_documents(
    documents: DataFrame,
    name_col: str = "doc_file",
    body_col: str = "body",
    mode: str = "PERMISSIVE",
) -> tuple[DataFrame, DataFrame]:
    """Parse slice documents held as text; return ``(entries, quarantine)``.

    A body that is not valid JSON, or goes on after its value, yields no entries and goes to the quarantine
    (all input columns except the body). A missing, null or empty
    ``playlists`` field yields no entries but is not quarantined. With
    ``mode="FAILFAST"`` the first unparseable document raises an error when
    the result is computed.
    """
    valid = is_json(F.col(body_col))
    if mode == "FAILFAST":
        failed = F.raise_error(F.concat(F.lit("not valid JSON: "), F.coalesce(F.col(name_col), F.lit("?"))))
        valid = F.when(valid, F.lit(True)).otherwise(failed.cast("boolean"))
    parsed = F.from_json(F.col(body_col), SLICE_SCHEMA)
    good = documents.where(valid).select(F.col(name_col).alias("slice_id"), parsed["playlists"].alias("playlists"))
    return explode_playlists(good), documents.where(~valid).drop(body_col)


__all__ = [
    "PLAYLIST_STRUCT",
    "entries_from_table",
    "explode_playlists",
    "first_slice_names",
    "is_json",
    "limit_slices",
    "list_slice_files",
    "parse_slice_documents",
    "read_first_slice_files",
    "read_slice_files",
    "with_fixed_fields",
    "zipped_fields",
]
