"""Invented tracks in the form of an export; several share an album."""

_NAMES = ("track_uri", "artist_name", "track_name", "album_name", "album_uri", "artist_uri")
_ROWS = (
    ("spotify:track:rain9", "Kettles", "Rain on Tin", "Weather Indoors", "spotify:album:indoors", "spotify:artist:kt1"),
    ("spotify:track:fog4", "Kettles", "Fog Machine", "Weather Indoors", "spotify:album:indoors", "spotify:artist:kt1"),
    ("spotify:track:moth2", "Finch", "Moth Parade", "Lamp Hours", "spotify:album:lamp", "spotify:artist:fi7"),
    ("spotify:track:wick5", "Finch", "Wick", "Lamp Hours", "spotify:album:lamp", "spotify:artist:fi7"),
    ("spotify:track:dune3", "Saltworks", "Dune Buggy Blues", "Low Tide", "spotify:album:tide", "spotify:artist:sw2"),
    ("spotify:track:kelp8", "Saltworks", "Kelp", "Low Tide", "spotify:album:tide", "spotify:artist:sw2"),
    ("spotify:track:gate6", "Old Orchard Road", "Gate", "Gate (Single)", "spotify:album:gate", "spotify:artist:oor"),
)
#: By the last part of the track URI.
TRACKS = {row[0].rpartition(":")[2]: dict(zip(_NAMES, row, strict=True)) for row in _ROWS}
