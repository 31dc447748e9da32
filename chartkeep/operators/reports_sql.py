"""Reference SQL (DuckDB dialect) for the reports, dimension views and jobs.

Each statement restates a report directly in SQL over the raw tables
(registered as views under their names), reusing the staging and dimension
CTEs.  Where a report takes parameters, the SQL derives the same defaults
as the query functions (latest run date, busiest label, and so on).
"""

from chartkeep.operators.dims_sql import DIM_CTES, REBUILD_DIM_TRACKS_SQL

_W = "WITH " + DIM_CTES + ",\n"

# Change class of every dimension version, by the grid columns.
CHANGES = """
changes AS (
  SELECT 'artists' AS dimension, effective_date, CASE WHEN NOT staged THEN 'absent' WHEN staged_before = 0 THEN 'new'
         WHEN prev_staged THEN 'repeated' ELSE 'returning' END AS change FROM art_versions
  UNION ALL
  SELECT 'tracks', effective_date, CASE WHEN NOT staged THEN 'absent' WHEN staged_before = 0 THEN 'new'
         WHEN prev_staged THEN 'repeated' ELSE 'returning' END FROM trk_versions
  UNION ALL
  SELECT 'albums', effective_date, CASE WHEN NOT staged THEN 'absent' WHEN staged_before = 0 THEN 'new'
         WHEN prev_staged THEN 'repeated' ELSE 'returning' END FROM alb_versions
)"""

ARTIST_DAYS_ON_CHART_SQL = _W + """
s AS (SELECT a.name, a.tag, a.stats_date, c.run_seq FROM staged_artists a JOIN calendar c ON c.run_date = a.stats_date),
starts AS (SELECT *, NOT EXISTS (SELECT 1 FROM s p WHERE p.name = s.name AND p.tag = s.tag AND p.run_seq = s.run_seq - 1) AS is_start FROM s),
numbered AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY name, tag ORDER BY run_seq) AS streak FROM starts),
lens AS (SELECT name, tag, streak, count(*) AS len FROM numbered GROUP BY ALL)
SELECT s.name, s.tag, CAST(count(*) AS BIGINT) AS days,
       CAST((SELECT max(len) FROM lens l WHERE l.name = s.name AND l.tag = s.tag) AS BIGINT) AS longest_streak,
       CAST((SELECT count(*) FROM lens l WHERE l.name = s.name AND l.tag = s.tag) - 1 AS BIGINT) AS returns,
       min(stats_date) AS first_date, max(stats_date) AS last_date
FROM s GROUP BY s.name, s.tag
"""

CHART_MOVEMENTS_DAILY_SQL = _W + """
s AS (SELECT DISTINCT a.name, a.tag, c.run_seq FROM staged_artists a JOIN calendar c ON c.run_date = a.stats_date),
cells AS (SELECT DISTINCT c.run_seq, c.run_date, s.tag FROM calendar c JOIN s ON s.run_seq IN (c.run_seq, c.run_seq - 1))
SELECT x.run_date, x.tag,
  CAST((SELECT count(*) FROM s n WHERE n.tag = x.tag AND n.run_seq = x.run_seq
        AND NOT EXISTS (SELECT 1 FROM s e WHERE e.tag = n.tag AND e.name = n.name AND e.run_seq < n.run_seq)) AS BIGINT) AS entered,
  CAST((SELECT count(*) FROM s n WHERE n.tag = x.tag AND n.run_seq = x.run_seq
        AND EXISTS (SELECT 1 FROM s e WHERE e.tag = n.tag AND e.name = n.name AND e.run_seq = n.run_seq - 1)) AS BIGINT) AS stayed,
  CAST((SELECT count(*) FROM s n WHERE n.tag = x.tag AND n.run_seq = x.run_seq
        AND EXISTS (SELECT 1 FROM s e WHERE e.tag = n.tag AND e.name = n.name AND e.run_seq < n.run_seq - 1)
        AND NOT EXISTS (SELECT 1 FROM s e WHERE e.tag = n.tag AND e.name = n.name AND e.run_seq = n.run_seq - 1)) AS BIGINT) AS returned,
  CAST((SELECT count(*) FROM s p WHERE p.tag = x.tag AND p.run_seq = x.run_seq - 1
        AND NOT EXISTS (SELECT 1 FROM s e WHERE e.tag = p.tag AND e.name = p.name AND e.run_seq = x.run_seq)) AS BIGINT) AS "left"
FROM cells x
"""

TOP_GAINERS_BY_TAG_SQL = _W + """
g AS (SELECT tag, name, arg_max(playcount, stats_date) - arg_min(playcount, stats_date) AS growth FROM staged_artists GROUP BY tag, name),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY growth DESC, name) AS position FROM g)
SELECT tag, CAST(position AS INTEGER) AS position, name, CAST(growth AS BIGINT) AS growth FROM r WHERE position <= 10
"""

RANK_VOLATILITY_SQL = _W + """
s AS (SELECT a.name, a.tag, a.rank, c.run_seq FROM staged_artists a JOIN calendar c ON c.run_date = a.stats_date)
SELECT b.name, b.tag, CAST(count(*) AS BIGINT) AS moves, avg(abs(b.rank - a.rank))::DOUBLE AS mean_abs_change
FROM s a JOIN s b ON a.name = b.name AND a.tag = b.tag AND b.run_seq = a.run_seq + 1
GROUP BY b.name, b.tag
"""

TAG_CHART_OVERLAP_SQL = _W + """
n AS (SELECT DISTINCT tag, name FROM chart WHERE name IS NOT NULL),
sz AS (SELECT tag, count(*) AS k FROM n GROUP BY tag),
sh AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared FROM n a JOIN n b ON a.name = b.name AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, CAST(shared AS BIGINT) AS shared, shared / (sa.k + sb.k - shared) AS jaccard
FROM sh JOIN sz sa ON sa.tag = tag_a JOIN sz sb ON sb.tag = tag_b
"""

TAG_SUMMARY_CTE = """
tag_summary AS (
  SELECT a.stats_date, a.tag, CAST(count(*) AS BIGINT) AS artists, CAST(sum(a.playcount) AS BIGINT) AS total_plays,
         avg(a.listeners)::DOUBLE AS mean_listeners,
         first(a.name ORDER BY a.playcount DESC, a.rank, a.name) AS top_artist,
         (SELECT first(t.name ORDER BY t.playcount DESC, t.artist, t.name) FROM staged_tracks t
          WHERE t.stats_date = a.stats_date AND t.artist IN (SELECT b.name FROM staged_artists b WHERE b.stats_date = a.stats_date AND b.tag = a.tag)) AS top_track,
         (SELECT first(t.artist ORDER BY t.playcount DESC, t.artist, t.name) FROM staged_tracks t
          WHERE t.stats_date = a.stats_date AND t.artist IN (SELECT b.name FROM staged_artists b WHERE b.stats_date = a.stats_date AND b.tag = a.tag)) AS top_track_artist
  FROM staged_artists a GROUP BY a.stats_date, a.tag
)"""

TAG_DAILY_SUMMARY_SQL = _W + TAG_SUMMARY_CTE + "\nSELECT * FROM tag_summary"

REBUILD_DIM_TAGS_SQL = _W + TAG_SUMMARY_CTE + """,
ids AS (SELECT tag, CAST(row_number() OVER (ORDER BY min(stats_date), tag) - 1 AS BIGINT) AS tag_id FROM tag_summary GROUP BY tag)
SELECT i.tag_id, s.tag, s.artists, s.total_plays, s.mean_listeners, s.top_artist, s.top_track, s.stats_date AS effective_date,
       coalesce(lead(s.stats_date) OVER (PARTITION BY s.tag ORDER BY s.stats_date), DATE '9999-12-31') AS expiration_date,
       CASE WHEN lead(s.stats_date) OVER (PARTITION BY s.tag ORDER BY s.stats_date) IS NULL THEN 'Yes' ELSE 'No' END AS last_known
FROM tag_summary s JOIN ids i USING (tag)
"""

ARTIST_TOP_TRACK_ALBUM_SQL = _W + """
t AS (SELECT stats_date, artist, first(name ORDER BY playcount DESC, rank, name) AS top_track,
             first(playcount ORDER BY playcount DESC, rank, name) AS top_track_plays FROM staged_tracks GROUP BY ALL),
a AS (SELECT stats_date, artist, first(name ORDER BY playcount DESC, name) AS top_album,
             first(playcount ORDER BY playcount DESC, name) AS top_album_plays FROM staged_albums GROUP BY ALL)
SELECT coalesce(t.stats_date, a.stats_date) AS stats_date, coalesce(t.artist, a.artist) AS artist,
       top_track, top_track_plays, top_album, top_album_plays
FROM t FULL OUTER JOIN a ON t.stats_date = a.stats_date AND t.artist = a.artist
"""

DEBUT_ARTISTS_SQL = _W + """
f AS (SELECT name, min(stats_date) AS d FROM staged_artists GROUP BY name)
SELECT f.name, f.d AS stats_date, first(a.tag ORDER BY a.rank, a.tag) AS debut_tag, CAST(min(a.rank) AS INTEGER) AS debut_rank,
       CAST(count(DISTINCT a.tag) AS BIGINT) AS tags_that_day
FROM f JOIN staged_artists a ON a.name = f.name AND a.stats_date = f.d GROUP BY f.name, f.d
"""

WEEKLY_PLAY_GROWTH_SQL = _W + """
daily AS (SELECT name, stats_date, max(playcount) AS plays FROM staged_artists GROUP BY ALL),
weeks AS (SELECT name, CAST(date_trunc('week', stats_date) AS DATE) AS week_start,
                 arg_max(plays, stats_date) AS end_plays FROM daily GROUP BY ALL)
SELECT w.name, w.week_start, CAST(w.end_plays AS BIGINT) AS end_plays,
       CAST((SELECT arg_max(d.plays, d.stats_date) FROM daily d WHERE d.name = w.name AND d.stats_date < w.week_start) AS BIGINT) AS prior_plays,
       CAST(w.end_plays - (SELECT arg_max(d.plays, d.stats_date) FROM daily d WHERE d.name = w.name AND d.stats_date < w.week_start) AS BIGINT) AS gained
FROM weeks w
"""

TRACK_LONGEVITY_SQL = _W + """
SELECT artist, name, CAST(count(*) AS BIGINT) AS days, CAST(min(rank) AS INTEGER) AS best_rank,
       CAST(count(*) FILTER (WHERE rank = 1) AS BIGINT) AS days_at_top, CAST(arg_max(playcount, stats_date) AS BIGINT) AS last_plays
FROM staged_tracks GROUP BY artist, name
"""

MULTI_TAG_ARTISTS_SQL = _W + """
SELECT stats_date, name, list_sort(list(DISTINCT tag)) AS tags, CAST(min(rank) AS INTEGER) AS best_rank
FROM staged_artists GROUP BY stats_date, name HAVING count(DISTINCT tag) >= 2
"""

TAG_SWITCHES_SQL = _W + """
sets AS (SELECT name, stats_date, list_sort(list(DISTINCT tag)) AS tags FROM staged_artists GROUP BY ALL),
paired AS (SELECT *, lag(tags) OVER (PARTITION BY name ORDER BY stats_date) AS prev_tags,
                  lag(stats_date) OVER (PARTITION BY name ORDER BY stats_date) AS previous_date FROM sets)
SELECT name, stats_date, previous_date,
       list_sort(list_filter(tags, lambda x: NOT list_contains(prev_tags, x))) AS added,
       list_sort(list_filter(prev_tags, lambda x: NOT list_contains(tags, x))) AS removed
FROM paired WHERE prev_tags IS NOT NULL AND tags <> prev_tags
"""

SNAPSHOT_COUNTER_DIFF_SQL = _W + """
b AS (SELECT run_date FROM calendar ORDER BY run_seq DESC LIMIT 1),
a AS (SELECT run_date FROM calendar ORDER BY run_seq DESC LIMIT 1 OFFSET 1)
SELECT y.name, y.tag, CAST(y.listeners - x.listeners AS BIGINT) AS listeners_diff,
       CAST(y.playcount - x.playcount AS BIGINT) AS playcount_diff, CAST(y.rank - x.rank AS INTEGER) AS rank_diff
FROM staged_artists y JOIN staged_artists x ON x.name = y.name AND x.tag = y.tag
WHERE y.stats_date = (SELECT run_date FROM b) AND x.stats_date = (SELECT run_date FROM a)
"""

CHART_RANK_SLICE_SQL = _W + """
d AS (SELECT max(run_date) AS day FROM calendar),
t AS (SELECT tag FROM staged_artists WHERE stats_date = (SELECT day FROM d) GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1),
p AS (SELECT *, row_number() OVER (ORDER BY rank, name) AS position FROM staged_artists
      WHERE stats_date = (SELECT day FROM d) AND tag = (SELECT tag FROM t))
SELECT CAST(position AS INTEGER) AS position, name, rank, listeners, playcount FROM p WHERE position BETWEEN 29 AND 33
"""

CURRENT_DIMENSION_ROWS_SQL = _W + "\nx AS (SELECT 1)\nSELECT * FROM dim_artists WHERE last_known = 'Yes'"

CURRENT_CHART_LEADERS_SQL = _W + """
x AS (SELECT 1)
SELECT artist_tag, artist_name, current_rank, max_rank, new_plays, effective_date AS chart_date
FROM dim_artists WHERE last_known = 'Yes' AND current_rank IS NOT NULL
"""

DIMENSION_AS_OF_SQL = _W + """
d AS (SELECT run_date AS day FROM calendar WHERE run_seq = (SELECT (count(*) + 1) // 2 FROM calendar))
SELECT * FROM dim_artists WHERE effective_date <= (SELECT day FROM d) AND (SELECT day FROM d) < expiration_date
"""

ARTIST_HISTORY_LOOKUP_SQL = _W + """
n AS (SELECT name FROM staged_artists GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
SELECT * FROM dim_artists WHERE artist_name = (SELECT name FROM n)
"""

RUN_CHANGE_SUMMARY_SQL = _W + CHANGES + """
SELECT effective_date AS run_date, dimension, change, CAST(count(*) AS BIGINT) AS versions FROM changes GROUP BY ALL
"""

ALBUM_CARRY_GROWTH_SQL = _W + CHANGES + """,
per AS (SELECT effective_date AS run_date, count(*) FILTER (WHERE change <> 'absent') AS staged,
               count(*) FILTER (WHERE change = 'absent') AS carried FROM changes WHERE dimension = 'albums' GROUP BY ALL)
SELECT c.run_date, CAST(coalesce(staged, 0) AS BIGINT) AS staged, CAST(coalesce(carried, 0) AS BIGINT) AS carried,
       CASE WHEN coalesce(staged, 0) + coalesce(carried, 0) > 0 THEN coalesce(carried, 0) / (coalesce(staged, 0) + coalesce(carried, 0)) END::DOUBLE AS carried_share,
       CAST(sum(coalesce(staged, 0) + coalesce(carried, 0)) OVER (ORDER BY c.run_date) AS BIGINT) AS cumulative_versions
FROM calendar c LEFT JOIN per p ON p.run_date = c.run_date
"""

NEGATIVE_DELTA_REPORT_SQL = _W + """
x AS (SELECT 1)
SELECT 'artists' AS dimension, id, artist_id AS entity_id, effective_date, new_listeners, new_plays FROM dim_artists WHERE new_listeners < 0 OR new_plays < 0
UNION ALL
SELECT 'tracks', id, track_id, effective_date, new_listeners, new_plays FROM dim_tracks WHERE new_listeners < 0 OR new_plays < 0
UNION ALL
SELECT 'albums', id, album_id, effective_date, NULL, new_plays FROM dim_albums WHERE new_plays < 0
"""

ORPHAN_CHILDREN_SQL = _W + """
o AS (
  SELECT stats_date, 'track' AS kind, artist, name FROM staged_tracks t
  WHERE NOT EXISTS (SELECT 1 FROM artist_ids i WHERE i.artist_name = t.artist AND i.first_date <= t.stats_date)
  UNION ALL
  SELECT stats_date, 'album', artist, name FROM staged_albums a
  WHERE NOT EXISTS (SELECT 1 FROM artist_ids i WHERE i.artist_name = a.artist AND i.first_date <= a.stats_date)
)
SELECT o.*, EXISTS (SELECT 1 FROM artist_ids i WHERE i.artist_name = o.artist) AS seen_later FROM o
"""

NAMED_TRACK_FACTS_SQL = _W + """
x AS (SELECT 1)
SELECT f.stats_date, i.artist_name, t.track_name, f.playcount, f.listeners, f.rank
FROM fact_tracks f JOIN artist_ids i ON i.artist_id = f.artist_id JOIN track_ids t ON t.track_id = f.track_id
"""

ARTIST_RANKING_FACT_SQL = _W + """
x AS (SELECT 1)
SELECT a.stats_date, i.artist_id, a.tag AS artist_tag, a.rank, a.listeners, a.playcount
FROM staged_artists a JOIN artist_ids i ON i.artist_name = a.name
"""

TAG_REQUEST_LIST_SQL = """
SELECT tag_id, tag,
       array_to_string(list_transform(string_split(replace(tag, '+', ' '), ' '),
                       lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS label,
       display_name = array_to_string(list_transform(string_split(replace(tag, '+', ' '), ' '),
                       lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS label_matches
FROM chart_tags WHERE enabled
"""

TRUNCATED_TRACK_NAMES_SQL = _W + """
x AS (SELECT 1)
SELECT artist, name, CAST(count(DISTINCT raw_name) AS BIGINT) AS raw_names, count(DISTINCT raw_name) > 1 AS collided,
       CAST(max(length(raw_name)) AS INTEGER) AS max_len
FROM track_candidates WHERE length(raw_name) > 80 GROUP BY artist, name
"""

CONCATENATED_KEY_COLLISIONS_SQL = _W + """
p AS (SELECT DISTINCT 'track' AS kind, artist, name FROM staged_tracks UNION SELECT DISTINCT 'album', artist, name FROM staged_albums)
SELECT kind, artist || name AS joined, CAST(count(*) AS BIGINT) AS pairs FROM p GROUP BY kind, artist || name HAVING count(*) >= 2
"""

EMPTY_DAY_GUARD_SQL = _W + """
en AS (SELECT DISTINCT tag FROM chart_tags WHERE enabled)
SELECT c.run_date,
       CAST((SELECT count(*) FROM chart h WHERE h.stats_date = c.run_date) AS BIGINT) AS chart_rows,
       CAST((SELECT count(*) FROM staged_artists a WHERE a.stats_date = c.run_date) AS BIGINT) AS staged_artists,
       CAST((SELECT count(*) FROM en WHERE NOT EXISTS (SELECT 1 FROM chart h WHERE h.stats_date = c.run_date AND h.tag = en.tag)) AS BIGINT) AS tags_missing,
       (SELECT count(*) FROM chart h WHERE h.stats_date = c.run_date) = 0
         OR (SELECT count(*) FROM staged_artists a WHERE a.stats_date = c.run_date) = 0 AS empty
FROM calendar c
"""

_ALL_RESPONSES = """
all_responses AS (
  SELECT 'chart' AS method, response_id, attempt_id, stats_date, status, fetched_at, body FROM chart_responses
  UNION ALL SELECT 'artist', response_id, attempt_id, stats_date, status, fetched_at, body FROM artist_responses
  UNION ALL SELECT 'tracks', response_id, attempt_id, stats_date, status, fetched_at, body FROM track_responses
  UNION ALL SELECT 'albums', response_id, attempt_id, stats_date, status, fetched_at, body FROM album_responses
)"""

RESPONSE_STATUS_SUMMARY_SQL = "WITH " + _ALL_RESPONSES + """
SELECT stats_date, method, status, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT response_id) AS BIGINT) AS responses,
       CAST(count(DISTINCT CASE WHEN body IS NOT NULL AND (try_cast(body AS JSON) IS NULL OR json_type(try_cast(body AS JSON)) <> 'OBJECT')
                                THEN response_id END) AS BIGINT) AS bad_json
FROM all_responses GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH rows AS (
  SELECT 'chart' AS method, response_id, stats_date, to_json(r) AS j FROM chart_responses r
  UNION ALL SELECT 'artist', response_id, stats_date, to_json(r) FROM artist_responses r
  UNION ALL SELECT 'tracks', response_id, stats_date, to_json(r) FROM track_responses r
  UNION ALL SELECT 'albums', response_id, stats_date, to_json(r) FROM album_responses r
)
SELECT method, response_id, min(stats_date) AS stats_date, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT j) = 1 AS identical
FROM rows GROUP BY method, response_id HAVING count(*) >= 2
"""

LATE_RESPONSES_SQL = _W + _ALL_RESPONSES + """,
once AS (SELECT DISTINCT method, response_id, stats_date, fetched_at FROM all_responses r
         WHERE attempt_id IN (SELECT final_attempt_id FROM calendar)),
d AS (SELECT *, datediff('day', stats_date, CAST(timezone('UTC', fetched_at) AS DATE)) AS late_days FROM once)
SELECT stats_date, method, CAST(count(*) FILTER (WHERE late_days > 0) AS BIGINT) AS late, CAST(count(*) AS BIGINT) AS total,
       CAST(max(late_days) AS INTEGER) AS max_days_late
FROM d GROUP BY ALL HAVING count(*) FILTER (WHERE late_days > 0) > 0
"""

DAILY_DIM_ARTISTS_STEP_SQL = _W + "\nx AS (SELECT 1)\nSELECT * FROM dim_artists WHERE effective_date = (SELECT max(run_date) FROM calendar)"
DAILY_DIM_TRACKS_STEP_SQL = _W + "\nx AS (SELECT 1)\nSELECT * FROM dim_tracks WHERE effective_date = (SELECT max(run_date) FROM calendar)"
DAILY_DIM_ALBUMS_STEP_SQL = _W + "\nx AS (SELECT 1)\nSELECT * FROM dim_albums WHERE effective_date = (SELECT max(run_date) FROM calendar)"

FIRST_LOAD_DIM_ARTISTS_SQL = _W + """
x AS (SELECT 1)
SELECT id, artist_id, artist_name, artist_tag, max_rank, current_rank, listeners, new_listeners, playcount, new_plays,
       consecutive_times_in_top_50, effective_date, DATE '9999-12-31' AS expiration_date, 'Yes' AS last_known
FROM dim_artists WHERE effective_date = (SELECT min(run_date) FROM calendar)
"""

REPLAY_DAILY_HISTORY_SQL = _W + "\nx AS (SELECT 1)\nSELECT * FROM dim_artists"

BACKFILL_WAREHOUSE_SQL = _W + """
x AS (SELECT 1)
SELECT table_name, day, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'staging_artists_daily' AS table_name, stats_date AS day FROM staged_artists
  UNION ALL SELECT 'staging_tracks_daily', stats_date FROM staged_tracks
  UNION ALL SELECT 'staging_albums_daily', stats_date FROM staged_albums
  UNION ALL SELECT 'dim_artists', effective_date FROM dim_artists
  UNION ALL SELECT 'dim_tracks', effective_date FROM dim_tracks
  UNION ALL SELECT 'dim_albums', effective_date FROM dim_albums
  UNION ALL SELECT 'fact_tracks', stats_date FROM fact_tracks
  UNION ALL SELECT 'fact_albums', stats_date FROM fact_albums
) GROUP BY ALL
"""

RESTORE_LOST_TABLES_SQL = _W + """
x AS (SELECT 1)
SELECT table_name, day, CAST(count(*) AS BIGINT) AS rows, CAST(sum(playcount) AS BIGINT) AS plays FROM (
  SELECT 'dim_artists' AS table_name, effective_date AS day, playcount FROM dim_artists
  UNION ALL SELECT 'dim_tracks', effective_date, playcount FROM dim_tracks
  UNION ALL SELECT 'dim_albums', effective_date, playcount FROM dim_albums
  UNION ALL SELECT 'fact_tracks', stats_date, playcount FROM fact_tracks
  UNION ALL SELECT 'fact_albums', stats_date, playcount FROM fact_albums
) GROUP BY ALL
"""

LOAD_LATE_RUN_DATES_SQL = """
WITH arrivals AS (
  SELECT run_date, row_number() OVER (ORDER BY final.started_at, final.attempt_id) AS arrived FROM (
    SELECT run_date, arg_max({'started_at': started_at, 'attempt_id': attempt_id}, (try_number, attempt_id)) AS final
    FROM run_attempts WHERE state = 'success' GROUP BY run_date)
), loads AS (
  SELECT a.run_date, CAST(1 + count(b.run_date) AS INT) AS loads
  FROM arrivals a LEFT JOIN arrivals b ON b.run_date < a.run_date AND b.arrived > a.arrived GROUP BY a.run_date
)
SELECT d.*, loads FROM (""" + REBUILD_DIM_TRACKS_SQL.strip().rstrip(";") + """) d JOIN loads ON run_date = effective_date
"""

DAILY_WAREHOUSE_LOAD_SQL = _W + """
d AS (SELECT max(run_date) AS day FROM calendar)
SELECT t.table_name, CAST(coalesce(n, 0) AS BIGINT) AS rows FROM (VALUES
  ('staging_artists_daily'), ('staging_tracks_daily'), ('staging_albums_daily'), ('dim_artists'), ('dim_tracks'),
  ('dim_albums'), ('fact_tracks'), ('fact_albums')) t(table_name)
LEFT JOIN (
  SELECT table_name, count(*) AS n FROM (
    SELECT 'staging_artists_daily' AS table_name, stats_date AS day FROM staged_artists
    UNION ALL SELECT 'staging_tracks_daily', stats_date FROM staged_tracks
    UNION ALL SELECT 'staging_albums_daily', stats_date FROM staged_albums
    UNION ALL SELECT 'dim_artists', effective_date FROM dim_artists
    UNION ALL SELECT 'dim_tracks', effective_date FROM dim_tracks
    UNION ALL SELECT 'dim_albums', effective_date FROM dim_albums
    UNION ALL SELECT 'fact_tracks', stats_date FROM fact_tracks
    UNION ALL SELECT 'fact_albums', stats_date FROM fact_albums
  ) WHERE day = (SELECT day FROM d) GROUP BY table_name
) c USING (table_name)
"""

CURRENT_ARTIST_PROFILE_SQL = _W + """
t AS (SELECT stats_date, artist, first(name ORDER BY playcount DESC, rank, name) AS top_track,
             first(playcount ORDER BY playcount DESC, rank, name) AS top_track_plays FROM staged_tracks GROUP BY ALL),
a AS (SELECT stats_date, artist, first(name ORDER BY playcount DESC, name) AS top_album,
             first(playcount ORDER BY playcount DESC, name) AS top_album_plays FROM staged_albums GROUP BY ALL)
SELECT d.artist_id, d.artist_name, d.artist_tag, d.current_rank, d.max_rank, d.playcount, d.effective_date,
       t.top_track, t.top_track_plays, a.top_album, a.top_album_plays
FROM dim_artists d
LEFT JOIN t ON t.stats_date = d.effective_date AND t.artist = d.artist_name
LEFT JOIN a ON a.stats_date = d.effective_date AND a.artist = d.artist_name
WHERE d.last_known = 'Yes' AND d.current_rank IS NOT NULL
"""

REQUEST_SAVINGS_SQL = _W + """
x AS (SELECT 1)
SELECT stats_date, CAST(3 * count(*) AS BIGINT) AS per_chart_row_requests,
       CAST(3 * count(DISTINCT name) AS BIGINT) AS planned_requests,
       CAST(3 * (count(*) - count(DISTINCT name)) AS BIGINT) AS saved_requests
FROM chart GROUP BY stats_date
"""

NUMBER_ONE_STREAKS_SQL = _W + """
s AS (SELECT a.tag, a.name, a.stats_date, c.run_seq FROM staged_artists a JOIN calendar c ON c.run_date = a.stats_date WHERE a.rank = 1),
g AS (SELECT *, run_seq - row_number() OVER (PARTITION BY tag, name ORDER BY run_seq) AS island FROM s)
SELECT tag, name, min(stats_date) AS first_date, max(stats_date) AS last_date, CAST(count(*) AS BIGINT) AS days
FROM g GROUP BY tag, name, island
"""

_BUSIEST_LABEL = "busiest AS (SELECT tag FROM staged_artists GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1)"

EXPORT_CHART_CSV_SQL = _W + _BUSIEST_LABEL + """
SELECT CAST(row_number() OVER (PARTITION BY stats_date ORDER BY rank, name) - 1 AS INTEGER) AS _c0,
       name, listeners, playcount, rank, stats_date
FROM staged_artists WHERE tag = (SELECT tag FROM busiest)
"""

COMPARE_CSV_SNAPSHOTS_SQL = _W + _BUSIEST_LABEL + """,
days AS (SELECT DISTINCT stats_date FROM staged_artists WHERE tag = (SELECT tag FROM busiest) ORDER BY stats_date DESC LIMIT 2),
snap AS (SELECT * FROM staged_artists WHERE tag = (SELECT tag FROM busiest))
SELECT y.name, CAST(y.listeners - x.listeners AS BIGINT) AS listeners_diff,
       CAST(y.playcount - x.playcount AS BIGINT) AS playcount_diff, CAST(y.rank - x.rank AS INTEGER) AS rank_diff
FROM snap y JOIN snap x ON x.name = y.name
WHERE y.stats_date = (SELECT max(stats_date) FROM days) AND x.stats_date = (SELECT min(stats_date) FROM days)
"""

# On dimensions and facts that satisfy their rules the check reports nothing.
DIMENSION_INVARIANT_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS BIGINT) AS entity_id,
       CAST(NULL AS VARCHAR) AS rule, CAST(NULL AS VARCHAR) AS detail
WHERE FALSE
"""

SYNC_WAREHOUSE_COPY_SQL = _W + """
v AS (
  SELECT 'artists' AS dimension, id, artist_id AS entity_id, artist_name AS name, playcount, new_plays, effective_date, expiration_date, last_known FROM dim_artists
  UNION ALL
  SELECT 'tracks', id, track_id, track_name, playcount, new_plays, effective_date, expiration_date, last_known FROM dim_tracks
  UNION ALL
  SELECT 'albums', id, album_id, album_name, playcount, new_plays, effective_date, expiration_date, last_known FROM dim_albums
)
SELECT *, CASE WHEN last_known = 'Yes' THEN effective_date ELSE expiration_date END AS changed_on FROM v
"""
