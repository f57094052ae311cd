"""All derived tables of one playlist collection, built lazily and shared.

Every derived table is a DataFrame built on demand from the entries frame, or
taken as given when a stored copy exists. Ids are fixed by checkpoints inside
their builders, so the tables agree with each other however often a plan is
re-executed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.operators import dictionaries, ingest, interactions, stats
from mixtape.session import ensure_checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


STORED = ("tracks", "track_dictionary", "playlist_dictionary", "track_counts", "artist_counts", "playlist_sizes", "edges")


class PlaylistAssets:
    """The derived tables of one set of playlist entries ``(slice_id, pid, tracks)``.

    Any table can be given instead of built, e.g. ``tracks=`` to start from a
    stored fact table, or ``track_dictionary=`` to reuse stored ids.
    """

    def __init__(self, entries: DataFrame | None = None, **given: DataFrame):
        unknown = set(given) - set(STORED)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        if entries is None and "tracks" not in given:
            raise ValueError("give entries or a tracks table")
        self.entries = entries
        self._given = given

    def _stored(self, name: str, build) -> DataFrame:
        given = self._given.get(name)
        return given if given is not None else build()

    @cached_property
    def tracks(self) -> DataFrame:
        """The fact table, written once to the shared checkpoint folder when built here.

        Only keyset pages read it; all other tables come from scans of the
        fields that they need.
        """
        return self._stored("tracks", lambda: written(ingest.flatten_tracks(self.entries)))

    def occurrences(self, *columns: str) -> DataFrame:
        """The given columns of the fact table, without building it."""
        tracks = self._given.get("tracks")
        return tracks.select(*columns) if tracks is not None else ingest.occurrences(self.entries, columns)

    @cached_property
    def playlists(self) -> DataFrame:
        """Playlists with occurrences: ``slice_id, pid, playlist_id, track_entries``."""
        return ingest.with_occurrences(ingest.assign_playlist_ids(self.entries))

    @cached_property
    def sizes(self) -> DataFrame:
        """``track_count`` of every playlist with occurrences, without its id."""
        if self.entries is None or "playlist_sizes" in self._given:
            return self.playlist_sizes.select("track_count")
        return ingest.with_occurrences(ingest.playlist_identities(self.entries)).select(F.col("track_entries").alias("track_count"))

    @cached_property
    def track_dictionary(self) -> DataFrame:
        return self._stored("track_dictionary", self._build_track_dictionary)

    @cached_property
    def playlist_dictionary(self) -> DataFrame:
        return self._stored("playlist_dictionary", self._build_playlist_dictionary)

    @cached_property
    def track_counts(self) -> DataFrame:
        return self._stored("track_counts", lambda: stats.track_counts(self.occurrences("track_uri", "track_name", "artist_name")))

    @cached_property
    def artist_counts(self) -> DataFrame:
        return self._stored("artist_counts", lambda: stats.artist_counts(self.occurrences("artist_name")))

    @cached_property
    def playlist_sizes(self) -> DataFrame:
        return self._stored("playlist_sizes", self._build_playlist_sizes)

    def _build_track_dictionary(self) -> DataFrame:
        if "tracks" in self._given:
            return dictionaries.track_dictionary(self.tracks)
        placed = ingest.placed_occurrences(self.entries, ["track_name", "artist_name", "album_name"])
        return dictionaries.track_dictionary(placed, ("slice_id", "pid", "pos"))

    def _build_playlist_dictionary(self) -> DataFrame:
        if "tracks" in self._given:
            return dictionaries.playlist_dictionary(self.tracks)
        return self.playlists.select("slice_id", "pid", "playlist_id")

    def _build_playlist_sizes(self) -> DataFrame:
        if "tracks" in self._given:
            return stats.playlist_sizes(self.tracks)
        return self.playlists.select("playlist_id", F.col("track_entries").alias("track_count"))

    @cached_property
    def edges(self) -> DataFrame:
        """The interaction edges, written once to the shared checkpoint folder when built here: many jobs read them repeatedly."""
        return self._stored("edges", lambda: written(interactions.interaction_edges(self._playlist_tracks(), self.track_dictionary)))

    def _playlist_tracks(self) -> DataFrame:
        if "tracks" in self._given:
            return self.tracks
        return ingest.playlist_tracks(self.entries, self.playlists)
