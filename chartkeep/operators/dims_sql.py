"""Reference SQL (DuckDB dialect) for the rebuilt type 2 dimensions and facts.

The SQL works differently from the Spark operator on purpose: it lays every
key over every run date from its first staged date on (a key x date grid),
keeps the staged dates plus the absent dates the rules ask for, and fills the
carried values with ``last_value(... IGNORE NULLS)``.  The Spark operator
instead computes everything from one window pass over the staged rows.
"""

from chartkeep.operators.staging_sql import STAGING_CTES


def _versions(prefix: str, obs: str, key: list[str], counters: list[str], ranked: bool, tombstone: bool) -> str:
    k = ", ".join(key)
    kq = ", ".join(f"k.{c}" for c in key)
    using = ", ".join(key + ["run_seq"])
    first = counters[0]
    carried = f"count(o_{first}) OVER wp AS staged_before,\n       " + ",\n       ".join(
        f"last_value(o_{c} IGNORE NULLS) OVER w AS {c},\n"
        f"       last_value(o_{c} IGNORE NULLS) OVER wp AS prev_{c}"
        for c in counters
    )
    obs_cols = ", ".join(f"o.{c} AS o_{c}" for c in counters)
    rank_cols = ", o.current_rank AS o_rank" if ranked else ""
    rank_out = (
        ",\n       o_rank AS current_rank, min(o_rank) OVER w AS max_rank, count(o_rank) OVER w AS appearances"
        if ranked
        else ""
    )
    keep = "staged OR prev_staged" if tombstone else "TRUE"
    return f"""
{prefix}_seq AS (
  SELECT o.*, c.run_seq FROM {obs} o JOIN calendar c ON c.run_date = o.effective_date
),
{prefix}_keys AS (
  SELECT {k}, min(run_seq) AS first_seq FROM {prefix}_seq GROUP BY {k}
),
{prefix}_grid AS (
  SELECT {kq}, c.run_seq, c.run_date, o.run_seq IS NOT NULL AS staged, {obs_cols}{rank_cols}
  FROM {prefix}_keys k JOIN calendar c ON c.run_seq >= k.first_seq
  LEFT JOIN {prefix}_seq o USING ({using})
),
{prefix}_flagged AS (
  SELECT *, coalesce(lag(staged) OVER (PARTITION BY {k} ORDER BY run_seq), FALSE) AS prev_staged
  FROM {prefix}_grid
),
{prefix}_filled AS (
  SELECT {k}, run_date AS effective_date, staged, prev_staged,
       {carried}{rank_out}
  FROM {prefix}_flagged
  WINDOW w AS (PARTITION BY {k} ORDER BY run_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY {k} ORDER BY run_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
{prefix}_kept AS (
  SELECT * FROM {prefix}_filled WHERE {keep}
),
{prefix}_versions AS (
  SELECT *, coalesce(lead(effective_date) OVER (PARTITION BY {k} ORDER BY effective_date), DATE '9999-12-31') AS expiration_date,
         CASE WHEN lead(effective_date) OVER (PARTITION BY {k} ORDER BY effective_date) IS NULL THEN 'Yes' ELSE 'No' END AS last_known
  FROM {prefix}_kept
)"""


DIM_CTES = (
    STAGING_CTES
    + """,
artist_obs AS (
  SELECT name AS artist_name, tag AS artist_tag, listeners, playcount, rank AS current_rank,
         stats_date AS effective_date FROM staged_artists
),
artist_ids AS (
  SELECT artist_name, first_date,
         CAST(row_number() OVER (ORDER BY first_date, artist_name) - 1 AS BIGINT) AS artist_id
  FROM (SELECT artist_name, min(effective_date) AS first_date FROM artist_obs GROUP BY artist_name)
),"""
    + _versions("art", "artist_obs", ["artist_name", "artist_tag"], ["listeners", "playcount"], True, True)
    + """,
dim_artists AS (
  SELECT CAST(row_number() OVER (ORDER BY v.effective_date, v.artist_name, v.artist_tag) AS BIGINT) AS id,
         i.artist_id, v.artist_name, v.artist_tag,
         CAST(v.max_rank AS INTEGER) AS max_rank,
         CAST(CASE WHEN v.staged THEN v.current_rank END AS INTEGER) AS current_rank,
         v.listeners, CAST(CASE WHEN v.staged THEN v.listeners - coalesce(v.prev_listeners, 0) ELSE 0 END AS BIGINT) AS new_listeners,
         v.playcount, CAST(CASE WHEN v.staged THEN v.playcount - coalesce(v.prev_playcount, 0) ELSE 0 END AS BIGINT) AS new_plays,
         CAST(v.appearances AS INTEGER) AS consecutive_times_in_top_50,
         v.effective_date, v.expiration_date, v.last_known
  FROM art_versions v JOIN artist_ids i USING (artist_name)
),
tracks_resolved AS (
  SELECT t.*, i.artist_id FROM staged_tracks t JOIN artist_ids i ON i.artist_name = t.artist AND i.first_date <= t.stats_date
),
track_obs AS (
  SELECT artist_id, name AS track_name, listeners, playcount, rank AS current_rank, stats_date AS effective_date
  FROM tracks_resolved
),
track_ids AS (
  SELECT artist_id, track_name,
         CAST(row_number() OVER (ORDER BY first_date, artist_id, track_name) - 1 AS BIGINT) AS track_id
  FROM (SELECT artist_id, track_name, min(effective_date) AS first_date FROM track_obs GROUP BY ALL)
),"""
    + _versions("trk", "track_obs", ["artist_id", "track_name"], ["listeners", "playcount"], True, True)
    + """,
dim_tracks AS (
  SELECT CAST(row_number() OVER (ORDER BY v.effective_date, v.artist_id, v.track_name) AS BIGINT) AS id,
         i.track_id, v.artist_id, v.track_name,
         CAST(v.max_rank AS INTEGER) AS max_rank,
         CAST(CASE WHEN v.staged THEN v.current_rank END AS INTEGER) AS current_rank,
         v.listeners, CAST(CASE WHEN v.staged THEN v.listeners - coalesce(v.prev_listeners, 0) ELSE 0 END AS BIGINT) AS new_listeners,
         v.playcount, CAST(CASE WHEN v.staged THEN v.playcount - coalesce(v.prev_playcount, 0) ELSE 0 END AS BIGINT) AS new_plays,
         v.effective_date, v.expiration_date, v.last_known
  FROM trk_versions v JOIN track_ids i USING (artist_id, track_name)
),
albums_resolved AS (
  SELECT a.*, i.artist_id FROM staged_albums a JOIN artist_ids i ON i.artist_name = a.artist AND i.first_date <= a.stats_date
),
album_obs AS (
  SELECT artist_id, name AS album_name, playcount, stats_date AS effective_date FROM albums_resolved
),
album_ids AS (
  SELECT artist_id, album_name,
         CAST(row_number() OVER (ORDER BY first_date, artist_id, album_name) - 1 AS BIGINT) AS album_id
  FROM (SELECT artist_id, album_name, min(effective_date) AS first_date FROM album_obs GROUP BY ALL)
),"""
    + _versions("alb", "album_obs", ["artist_id", "album_name"], ["playcount"], False, False)
    + """,
dim_albums AS (
  SELECT CAST(row_number() OVER (ORDER BY v.effective_date, v.artist_id, v.album_name) AS BIGINT) AS id,
         i.album_id, v.artist_id, v.album_name,
         v.playcount, CAST(CASE WHEN v.staged THEN v.playcount - coalesce(v.prev_playcount, 0) ELSE 0 END AS BIGINT) AS new_plays,
         v.effective_date, v.expiration_date, v.last_known
  FROM alb_versions v JOIN album_ids i USING (artist_id, album_name)
),
fact_tracks AS (
  SELECT t.stats_date, i.track_id, t.artist_id, t.playcount, t.listeners, t.rank
  FROM tracks_resolved t JOIN track_ids i ON i.artist_id = t.artist_id AND i.track_name = t.name
),
fact_albums AS (
  SELECT a.stats_date, i.album_id, a.artist_id, a.playcount
  FROM albums_resolved a JOIN album_ids i ON i.artist_id = a.artist_id AND i.album_name = a.name
)"""
)

REBUILD_DIM_ARTISTS_SQL = "WITH " + DIM_CTES + "\nSELECT * FROM dim_artists"
REBUILD_DIM_TRACKS_SQL = "WITH " + DIM_CTES + "\nSELECT * FROM dim_tracks"
REBUILD_DIM_ALBUMS_SQL = "WITH " + DIM_CTES + "\nSELECT * FROM dim_albums"
LOAD_FACT_TRACKS_SQL = "WITH " + DIM_CTES + "\nSELECT * FROM fact_tracks"
LOAD_FACT_ALBUMS_SQL = "WITH " + DIM_CTES + "\nSELECT * FROM fact_albums"
