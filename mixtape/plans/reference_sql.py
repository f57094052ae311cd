"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (``slice_playlists``, ``slice_headers``,
``slice_documents``, ``api_calls``). They are used by the test-suite as an
independent statement of each job's result, computed by a different engine.
"""

from mixtape.operators.dictionaries import PLAYLIST_DICTIONARY_SQL, TRACK_DICTIONARY_SQL
from mixtape.operators.ingest import ASSIGN_PLAYLIST_IDS_SQL, TRACKS_SQL
from mixtape.operators.interactions import INTERACTION_EDGES_SQL
from mixtape.operators.lookups import (
    DEFAULT_SEEDS_SQL,
    PAGE_TRACKS_AFTER_SQL,
    PAGE_TRACKS_SQL,
    SEARCH_TRACKS_SQL,
    SHARE_OF_LEADER_SQL,
    TOP_ARTISTS_SQL,
    TOP_TRACKS_SQL,
)
from mixtape.operators.quality import (
    ARTIST_NAMESAKES_SQL,
    SLICE_ENTRY_CHECKS_SQL,
    SLICE_LANDING_AUDIT_SQL,
    URI_ANOMALIES_SQL,
    URI_SPELLING_CONFLICTS_SQL,
)
from mixtape.operators.report import COLLECTION_REPORT_SQL
from mixtape.operators.similar import PLAYLIST_SIMILARITY_RECS_SQL, TITLE_TRACK_RECS_SQL
from mixtape.operators.stats import (
    ARTIST_COUNTS_SQL,
    CATALOG_TOTALS_SQL,
    DATASET_SUMMARY_SQL,
    PLAYLIST_SIZES_SQL,
    SUMMARY_TOTALS_SQL,
    TRACK_COUNTS_SQL,
)

# Every derived table as a common table expression.
ASSETS_CTE = f"""
WITH tracks AS ({TRACKS_SQL}),
track_dictionary AS ({TRACK_DICTIONARY_SQL}),
playlist_dictionary AS ({PLAYLIST_DICTIONARY_SQL}),
track_counts AS ({TRACK_COUNTS_SQL}),
artist_counts AS ({ARTIST_COUNTS_SQL}),
playlist_sizes AS ({PLAYLIST_SIZES_SQL}),
edges AS ({INTERACTION_EDGES_SQL}),
main_spelling AS (
  SELECT track_uri, track_name, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY track_uri ORDER BY count DESC, track_name, artist_name) AS k
    FROM track_counts) WHERE k = 1),
calls AS (
  SELECT call_id, route, called_at, received_at, seeds, q,
         coalesce(top_n, 10) AS top_n,
         coalesce(result_limit, CASE WHEN route = 'search' THEN 8 ELSE 20 END) AS result_limit,
         coalesce(page, 0) AS page, coalesce(page_size, 50) AS page_size
  FROM (SELECT DISTINCT ON (call_id) * FROM api_calls ORDER BY call_id)),
validated AS (
  SELECT *, reason IS NULL AS valid, received_at > called_at + INTERVAL 1 HOUR AS late FROM (
    SELECT *, CASE
      WHEN route = 'stats' THEN CASE WHEN top_n NOT BETWEEN 1 AND 100 THEN 'bad_top_n' END
      WHEN route IN ('top_tracks', 'top_artists') THEN CASE WHEN result_limit NOT BETWEEN 1 AND 200 THEN 'bad_limit' END
      WHEN route = 'tracks' THEN CASE WHEN page < 0 THEN 'bad_page'
                                      WHEN page_size NOT BETWEEN 1 AND 200 THEN 'bad_size' END
      WHEN route = 'search' THEN CASE WHEN q IS NULL OR q = '' THEN 'missing_q'
                                      WHEN result_limit NOT BETWEEN 1 AND 50 THEN 'bad_limit' END
      WHEN route IN ('recommend_popular', 'recommend_cooccurrence') THEN
        CASE WHEN seeds IS NULL OR len(list_filter(seeds, lambda x: x IS NOT NULL)) = 0 THEN 'missing_seeds'
             WHEN result_limit NOT BETWEEN 1 AND 200 THEN 'bad_limit' END
      ELSE 'bad_route' END AS reason
    FROM calls)),
call_seeds AS (
  SELECT DISTINCT call_id, route, CASE WHEN starts_with(s, 'spotify:track:') THEN substr(s, 15) ELSE s END AS seed_uri
  FROM (SELECT call_id, route, unnest(seeds) AS s FROM validated
        WHERE valid AND route IN ('recommend_popular', 'recommend_cooccurrence'))
  WHERE s IS NOT NULL),
default_seeds AS ({DEFAULT_SEEDS_SQL})
"""


def _q(body: str) -> str:
    return ASSETS_CTE + body


# Co-occurrence answers for requests given as req_seeds(request_id, seed_uri)
# and req_limits(request_id, lim).
COOCCURRENCE_BODY = """
, known AS (SELECT DISTINCT r.request_id, d.track_id AS seed_id
            FROM req_seeds r JOIN track_dictionary d ON r.seed_uri = d.track_uri),
scores AS (
  SELECT k.request_id, e2.track_id, count(*) AS score
  FROM known k JOIN edges e1 ON e1.track_id = k.seed_id JOIN edges e2 ON e2.playlist_id = e1.playlist_id
  GROUP BY ALL),
cut AS (
  SELECT * FROM (
    SELECT s.*, l.lim, row_number() OVER (PARTITION BY s.request_id ORDER BY score DESC, track_id) AS p
    FROM scores s JOIN req_limits l USING (request_id)
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.request_id = s.request_id AND k.seed_id = s.track_id))
  WHERE p <= lim),
named AS (
  SELECT c.request_id, d.track_uri, m.track_name, m.artist_name, c.score
  FROM cut c JOIN track_dictionary d USING (track_id) JOIN main_spelling m ON m.track_uri = d.track_uri)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, track_uri) AS rank,
       track_uri, track_name, artist_name, score AS count, CAST(score AS DOUBLE) AS score
FROM named
"""

POPULAR_BODY = """
, ranked AS (SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS pop_rank, *
             FROM track_counts),
cand AS (
  SELECT l.request_id, r.* FROM req_limits l JOIN ranked r ON r.pop_rank <= l.lim
  WHERE NOT EXISTS (SELECT 1 FROM req_seeds s WHERE s.request_id = l.request_id AND s.seed_uri = r.track_uri))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY pop_rank) AS rank,
       track_uri, track_name, artist_name, count, CAST(count AS DOUBLE) AS score
FROM cand
"""

FIRST_COOCCURRENCE_CALL = """
, first_call AS (SELECT min(call_id) AS call_id FROM validated WHERE valid AND route = 'recommend_cooccurrence'),
req_seeds AS (SELECT 0 AS request_id, seed_uri FROM call_seeds WHERE call_id = (SELECT call_id FROM first_call)),
req_limits AS (SELECT 0 AS request_id, 20 AS lim)
"""

DEFAULT_SEED_REQUEST = """
, req_seeds AS (SELECT DISTINCT 0 AS request_id, track_uri AS seed_uri FROM default_seeds),
req_limits AS (SELECT 0 AS request_id, {lim} AS lim)
"""

COOCCURRENCE_CALLS = """
, req_seeds AS (SELECT call_id AS request_id, seed_uri FROM call_seeds WHERE route = 'recommend_cooccurrence'),
req_limits AS (SELECT call_id AS request_id, result_limit AS lim FROM validated
               WHERE valid AND route = 'recommend_cooccurrence')
"""

POPULAR_CALLS = """
, req_seeds AS (SELECT call_id AS request_id, seed_uri FROM call_seeds WHERE route = 'recommend_popular'),
req_limits AS (SELECT call_id AS request_id, result_limit AS lim FROM validated
               WHERE valid AND route = 'recommend_popular')
"""

INGEST_SLICES_BASE = _q("SELECT * FROM tracks")
ASSIGN_PLAYLIST_IDS = ASSIGN_PLAYLIST_IDS_SQL
TRACK_DICTIONARY = _q("SELECT * FROM track_dictionary")
PLAYLIST_DICTIONARY = _q("SELECT * FROM playlist_dictionary")
TRACK_COUNTS = _q("SELECT * FROM track_counts")
ARTIST_COUNTS = _q("SELECT * FROM artist_counts")
PLAYLIST_SIZES = _q("SELECT * FROM playlist_sizes")
INTERACTION_EDGES = _q("SELECT * FROM edges")
INTERACTION_SHAPE = _q(
    """SELECT (SELECT coalesce(max(playlist_id) + 1, 0) FROM playlist_dictionary) AS n_playlists,
              (SELECT coalesce(max(track_id) + 1, 0) FROM track_dictionary) AS n_tracks,
              (SELECT count(*) FROM edges) AS nonzeros"""
)
SUMMARY_TOTALS = _q(f"SELECT * FROM ({SUMMARY_TOTALS_SQL})")
DATASET_SUMMARY = _q(f"SELECT * FROM ({DATASET_SUMMARY_SQL})")
CATALOG_TOTALS = _q(f"SELECT * FROM ({CATALOG_TOTALS_SQL})")
TOP_TRACKS = _q(TOP_TRACKS_SQL.format(limit=20))
TOP_ARTISTS = _q(TOP_ARTISTS_SQL.format(limit=20))
DEFAULT_SEEDS = _q("SELECT * FROM default_seeds")
SEARCH_TRACKS = _q(
    SEARCH_TRACKS_SQL.format(
        q="(SELECT q FROM validated WHERE valid AND route = 'search' ORDER BY call_id LIMIT 1)", limit=8
    )
)
PAGE_TRACKS = _q(PAGE_TRACKS_SQL.format(page=0, size=50))
PAGE_TRACKS_AFTER = _q(PAGE_TRACKS_AFTER_SQL.format(pl=10, pos=3, size=50))
SHARE_OF_LEADER = _q(f"SELECT * FROM ({SHARE_OF_LEADER_SQL})")

RECOMMEND_COOCCURRENCE = _q(
    FIRST_COOCCURRENCE_CALL
    + COOCCURRENCE_BODY.replace("SELECT request_id, row_number()", "SELECT * EXCLUDE (request_id) FROM (SELECT request_id, row_number()")
    + ")"
)
FLAGSHIP_DEFAULT_SEED_RECS = _q(
    DEFAULT_SEED_REQUEST.format(lim=10)
    + COOCCURRENCE_BODY.replace("SELECT request_id, row_number()", "SELECT * EXCLUDE (request_id) FROM (SELECT request_id, row_number()")
    + ")"
)
RECOMMEND_POPULAR = _q(
    DEFAULT_SEED_REQUEST.format(lim=20)
    + POPULAR_BODY.replace("SELECT request_id, row_number()", "SELECT * EXCLUDE (request_id) FROM (SELECT request_id, row_number()")
    + ")"
)
RECOMMENDATION_REPORT = _q(
    DEFAULT_SEED_REQUEST.format(lim=10)
    + ", co AS (WITH "
    + COOCCURRENCE_BODY.lstrip().lstrip(",")
    + "), pop AS (WITH "
    + POPULAR_BODY.lstrip().lstrip(",")
    + """), both_models AS (
      SELECT 'popular' AS model, * EXCLUDE (request_id) FROM pop
      UNION ALL SELECT 'cooccurrence' AS model, * EXCLUDE (request_id) FROM co)
    SELECT *, coalesce(CAST(count AS DOUBLE) / nullif(max(CASE WHEN rank = 1 THEN count END)
                                                     OVER (PARTITION BY model), 0), 0.0) AS share
    FROM both_models"""
)

VALIDATE_API_CALLS = _q("SELECT call_id, route, called_at, valid, reason, late FROM validated")
NORMALIZE_SEEDS = _q("SELECT call_id, seed_uri FROM call_seeds")
RESOLVE_SEEDS = _q(
    """SELECT s.call_id, s.seed_uri, d.track_id, d.track_id IS NOT NULL AS known
       FROM call_seeds s LEFT JOIN track_dictionary d ON s.seed_uri = d.track_uri"""
)
SEED_FANOUT = _q(
    """, co_calls AS (SELECT call_id FROM validated WHERE valid AND route = 'recommend_cooccurrence'),
    known AS (SELECT DISTINCT s.call_id, d.track_id FROM call_seeds s JOIN track_dictionary d ON s.seed_uri = d.track_uri
              WHERE s.route = 'recommend_cooccurrence'),
    touched AS (SELECT DISTINCT k.call_id, e.playlist_id FROM known k JOIN edges e USING (track_id)),
    psize AS (SELECT playlist_id, count(*) AS n FROM edges GROUP BY ALL)
    SELECT c.call_id,
      (SELECT count(*) FROM known k WHERE k.call_id = c.call_id) AS known_seeds,
      (SELECT count(*) FROM touched t WHERE t.call_id = c.call_id) AS touched_playlists,
      (SELECT count(*) FROM known k JOIN edges e USING (track_id) WHERE k.call_id = c.call_id) AS seed_edges,
      (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM touched t JOIN psize USING (playlist_id)
       WHERE t.call_id = c.call_id) AS candidate_edges
    FROM co_calls c"""
)
BATCH_RECOMMEND_COOCCURRENCE = _q(
    COOCCURRENCE_CALLS
    + COOCCURRENCE_BODY.replace("SELECT request_id, row_number()", "SELECT request_id AS call_id, row_number()")
)
BATCH_RECOMMEND_POPULAR = _q(
    POPULAR_CALLS + POPULAR_BODY.replace("SELECT request_id, row_number()", "SELECT request_id AS call_id, row_number()")
)
BATCH_TOP_LIST_CALLS = _q(
    """, tt AS (SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS rank, * FROM track_counts),
    ta AS (SELECT row_number() OVER (ORDER BY count DESC, artist_name) AS rank, * FROM artist_counts)
    SELECT v.call_id, t.rank, t.track_name, t.artist_name, t.count
    FROM validated v JOIN tt t ON t.rank <= v.result_limit WHERE v.valid AND v.route = 'top_tracks'
    UNION ALL
    SELECT v.call_id, a.rank, NULL, a.artist_name, a.count
    FROM validated v JOIN ta a ON a.rank <= v.result_limit WHERE v.valid AND v.route = 'top_artists'"""
)
BATCH_SEARCH_CALLS = _q(
    """, hits AS (
      SELECT v.call_id, v.result_limit, c.*,
             row_number() OVER (PARTITION BY v.call_id ORDER BY c.count DESC, c.track_uri, c.track_name, c.artist_name) AS rank
      FROM validated v JOIN track_counts c
        ON contains(replace(upper(c.track_name), 'ẞ', 'SS'), replace(upper(v.q), 'ẞ', 'SS'))
      WHERE v.valid AND v.route = 'search')
    SELECT call_id, rank, track_uri, track_name, artist_name, count FROM hits WHERE rank <= result_limit"""
)
BATCH_PAGE_CALLS = _q(
    """, indexed AS (
      SELECT row_number() OVER (ORDER BY playlist_id NULLS FIRST, pos NULLS FIRST, track_uri NULLS FIRST,
                                track_name NULLS FIRST, artist_name NULLS FIRST, album_name NULLS FIRST) - 1 AS row_index,
             playlist_id, pos, track_uri, track_name, artist_name, album_name FROM tracks),
    total AS (SELECT count(*) AS total FROM tracks)
    SELECT v.call_id, i.row_index - v.page * v.page_size + 1 AS row, i.playlist_id, i.pos, i.track_uri, i.track_name,
           i.artist_name, i.album_name, (SELECT total FROM total) AS total
    FROM validated v JOIN indexed i
      ON i.row_index >= CAST(v.page AS BIGINT) * v.page_size AND i.row_index < CAST(v.page AS BIGINT) * v.page_size + v.page_size
    WHERE v.valid AND v.route = 'tracks'"""
)
BATCH_STATS_CALLS = _q(
    f""", tt AS (SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS rank, * FROM track_counts),
    ta AS (SELECT row_number() OVER (ORDER BY count DESC, artist_name) AS rank, * FROM artist_counts),
    totals AS ({SUMMARY_TOTALS_SQL})
    SELECT v.call_id, totals.*,
      coalesce((SELECT list({{'rank': rank, 'track_name': track_name, 'artist_name': artist_name, 'count': count}} ORDER BY rank)
                FROM tt WHERE rank <= v.top_n), []) AS top_tracks,
      coalesce((SELECT list({{'rank': rank, 'artist_name': artist_name, 'count': count}} ORDER BY rank)
                FROM ta WHERE rank <= v.top_n), []) AS top_artists
    FROM validated v, totals WHERE v.valid AND v.route = 'stats'"""
)

LIMIT_SLICES = (
    "WITH sp AS (SELECT * FROM slice_playlists WHERE slice_file IN "
    "(SELECT DISTINCT slice_file FROM slice_playlists ORDER BY slice_file LIMIT 3)) "
    + TRACKS_SQL.replace("slice_playlists", "sp")
)

SLICE_ENTRY_CHECKS = SLICE_ENTRY_CHECKS_SQL
SLICE_LANDING_AUDIT = SLICE_LANDING_AUDIT_SQL
URI_ANOMALIES = URI_ANOMALIES_SQL
URI_SPELLING_CONFLICTS = _q(URI_SPELLING_CONFLICTS_SQL)
ARTIST_NAMESAKES = _q(ARTIST_NAMESAKES_SQL)

# Slice documents held as JSON text, parsed like the Spark reader: invalid
# JSON gives nothing, a pid that is not a JSON integer reads as null, and
# tracks keep the six fixed fields.
DOCUMENT_ENTRIES = """
doc_entries AS (
  SELECT doc_file AS slice_file,
         CASE WHEN json_type(pj, '$.pid') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(pj, '$.pid') AS INTEGER) END AS pid,
         CASE WHEN json_type(pj, '$.tracks') = 'ARRAY'
              THEN json_transform(json_extract(pj, '$.tracks'),
                   '[{"track_uri": "VARCHAR", "artist_name": "VARCHAR", "track_name": "VARCHAR",
                      "album_name": "VARCHAR", "album_uri": "VARCHAR", "artist_uri": "VARCHAR"}]') END AS tracks
  FROM (SELECT doc_file,
               unnest(CASE WHEN json_type(body, '$.playlists') = 'ARRAY'
                           THEN CAST(json_extract(body, '$.playlists') AS JSON[]) END) AS pj
        FROM slice_documents WHERE json_valid(body)))
"""

INGEST_JSON_DOCUMENTS = "WITH " + DOCUMENT_ENTRIES + TRACKS_SQL.replace("slice_playlists", "doc_entries")

MERGE_NEW_SLICES = (
    "WITH "
    + DOCUMENT_ENTRIES
    + """,
table_files AS (
  SELECT DISTINCT s.slice_file, coalesce(h.landed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS landed_at, 0 AS source
  FROM slice_playlists s LEFT JOIN slice_headers h USING (slice_file)),
readable AS (SELECT doc_file AS slice_file, landed_at, 1 AS source FROM slice_documents WHERE json_valid(body)),
winner AS (
  SELECT slice_file, source FROM (
    SELECT *, row_number() OVER (PARTITION BY slice_file ORDER BY landed_at DESC, source DESC) AS k
    FROM (SELECT * FROM table_files UNION ALL SELECT * FROM readable))
  WHERE k = 1),
merged AS (
  SELECT slice_file, pid,
         list_transform(tracks, lambda t: {'track_uri': t.track_uri, 'artist_name': t.artist_name,
                                           'track_name': t.track_name, 'album_name': t.album_name,
                                           'album_uri': t.album_uri, 'artist_uri': t.artist_uri}) AS tracks
  FROM slice_playlists WHERE slice_file IN (SELECT slice_file FROM winner WHERE source = 0)
  UNION ALL
  SELECT slice_file, pid, tracks FROM doc_entries WHERE slice_file IN (SELECT slice_file FROM winner WHERE source = 1))
"""
    + TRACKS_SQL.replace("slice_playlists", "merged")
)

_ASSET_ROWS = """
SELECT 'tracks' AS asset, count(*) AS rows FROM tracks
UNION ALL SELECT 'id_mappings', count(*) FROM track_dictionary
UNION ALL SELECT 'playlist_mappings', count(*) FROM playlist_dictionary
UNION ALL SELECT 'track_counts', count(*) FROM track_counts
UNION ALL SELECT 'artist_counts', count(*) FROM artist_counts
UNION ALL SELECT 'playlist_sizes', count(*) FROM playlist_sizes
UNION ALL SELECT 'interactions', count(*) FROM edges
"""
FULL_ETL_RUN = _q(_ASSET_ROWS + "UNION ALL SELECT 'stats', CAST(1 AS BIGINT)")
LOAD_CATALOG = _q(_ASSET_ROWS)

CALL_OUTCOME_DAILY = _q(
    f""", answered AS (
      SELECT call_id FROM ({BATCH_STATS_CALLS})
      UNION SELECT call_id FROM ({BATCH_TOP_LIST_CALLS})
      UNION SELECT call_id FROM ({BATCH_SEARCH_CALLS})
      UNION SELECT call_id FROM ({BATCH_PAGE_CALLS})
      UNION SELECT call_id FROM ({BATCH_RECOMMEND_POPULAR})
      UNION SELECT call_id FROM ({BATCH_RECOMMEND_COOCCURRENCE}))
    SELECT CAST(timezone('UTC', called_at) AS DATE) AS day, route, count(*) AS calls,
           count(*) FILTER (WHERE NOT valid) AS rejected, count(*) FILTER (WHERE late) AS late,
           count(*) FILTER (WHERE valid AND call_id NOT IN (SELECT call_id FROM answered)) AS empty
    FROM validated GROUP BY ALL"""
)

_PAIRS = """
, pairs AS (
  SELECT x.track_id AS a, y.track_id AS b, count(*) AS shared
  FROM edges x JOIN edges y ON x.playlist_id = y.playlist_id AND x.track_id < y.track_id
  GROUP BY ALL)
"""

ALL_TRACK_NEIGHBORS = _q(
    _PAIRS
    + """, both_ways AS (SELECT a AS t, b AS n, shared FROM pairs UNION ALL SELECT b, a, shared FROM pairs),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY shared DESC, n) AS rank FROM both_ways)
    SELECT d1.track_uri, r.rank, d2.track_uri AS neighbor_uri, r.shared
    FROM ranked r JOIN track_dictionary d1 ON d1.track_id = r.t JOIN track_dictionary d2 ON d2.track_id = r.n
    WHERE r.rank <= 20"""
)

FREQUENT_TRACK_PAIRS = _q(
    _PAIRS
    + """, support AS (SELECT greatest(2, CAST(ceil(count(*) * 0.005) AS BIGINT)) AS m FROM playlist_dictionary)
    SELECT d1.track_uri AS track_uri_a, d2.track_uri AS track_uri_b, p.shared AS playlists
    FROM pairs p JOIN track_dictionary d1 ON d1.track_id = p.a JOIN track_dictionary d2 ON d2.track_id = p.b
    WHERE p.shared >= (SELECT m FROM support)"""
)

PLAYLIST_CONTINUATION = _q(
    """, req_seeds AS (SELECT e.playlist_id AS request_id, d.track_uri AS seed_uri
                    FROM edges e JOIN track_dictionary d USING (track_id)),
    req_limits AS (SELECT DISTINCT playlist_id AS request_id, 10 AS lim FROM edges)"""
    + COOCCURRENCE_BODY.replace(
        "SELECT request_id, row_number()", "SELECT playlist_id, rank, track_uri, count FROM (SELECT request_id AS playlist_id, row_number()"
    )
    + ")"
)

COLLECTION_REPORT = COLLECTION_REPORT_SQL
PLAYLIST_SIMILARITY_RECS = _q(PLAYLIST_SIMILARITY_RECS_SQL)
TITLE_TRACK_RECS = _q(TITLE_TRACK_RECS_SQL)

# Known tracks keep their ids, new ones follow in order; occurrences are those of the merged slices.
INCREMENTAL_ETL_RUN = f"""
WITH before AS (SELECT DISTINCT track_uri FROM ({TRACKS_SQL}) WHERE track_uri IS NOT NULL),
after AS (SELECT track_uri, count(*) AS n FROM ({MERGE_NEW_SLICES}) WHERE track_uri IS NOT NULL GROUP BY track_uri),
every AS (SELECT coalesce(b.track_uri, a.track_uri) AS track_uri, b.track_uri IS NULL AS is_new, coalesce(n, 0) AS occurrences
          FROM before b FULL JOIN after a ON a.track_uri = b.track_uri)
SELECT track_uri, row_number() OVER (ORDER BY is_new, track_uri) - 1 AS track_id, is_new, occurrences FROM every
"""
