"""Reference SQL (DuckDB dialect) for the calendar, chart and staging steps.

These statements restate what the Spark operators compute, row by row, in
plain SQL over the raw tables registered as views under their own names.
The tests run both and compare.  The CTE blocks are shared by the reference
SQL of the reports built on staging.
"""

# The run calendar, the final-attempt responses of each method, and the
# three staging tables, as one WITH list.
STAGING_CTES = r"""
calendar AS (
  SELECT run_date, attempt_id AS final_attempt_id, CAST(attempts AS BIGINT) AS attempts,
         CAST(row_number() OVER (ORDER BY run_date) AS INTEGER) AS run_seq,
         CAST(timezone('UTC', started_at) AS DATE) > run_date AS late
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY run_date
                              ORDER BY (state = 'success') DESC, try_number DESC, attempt_id DESC) AS rn,
           count(*) OVER (PARTITION BY run_date) AS attempts,
           max(CASE WHEN state = 'success' THEN 1 ELSE 0 END) OVER (PARTITION BY run_date) AS has_success
    FROM run_attempts)
  WHERE rn = 1 AND has_success = 1
),
chart_parsed AS (
  SELECT r.response_id, r.stats_date, r.tag, r.fetched_at, r.status, r.body,
         try_cast(r.body AS JSON) AS j
  FROM chart_responses r JOIN calendar c ON r.attempt_id = c.final_attempt_id
),
chart_chosen AS (
  SELECT * FROM (
    SELECT *, json_extract(j, '$.topartists.artist') AS lst,
           row_number() OVER (PARTITION BY stats_date, tag ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM chart_parsed
    WHERE status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.error')
      AND json_type(j, '$.topartists.artist') IN ('ARRAY', 'OBJECT'))
  WHERE rn = 1
),
chart_elements AS (
  SELECT stats_date, tag, response_id, i AS pos, l[i] AS e
  FROM (SELECT stats_date, tag, response_id,
               CASE WHEN json_type(lst) = 'ARRAY' THEN CAST(lst AS JSON[]) ELSE [lst] END AS l
        FROM chart_chosen) s,
       LATERAL (SELECT unnest(range(1, len(s.l) + 1)) AS i)
),
chart AS (
  SELECT stats_date, tag, CAST(pos AS INTEGER) AS rank,
         json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.url') AS url,
         json_extract_string(e, '$.mbid') AS mbid
  FROM chart_elements
  WHERE json_extract_string(e, '$.name') IS NOT NULL
),
chart_keys AS (
  SELECT DISTINCT stats_date, tag, name AS artist FROM chart
),
artist_parsed AS (
  SELECT r.response_id, r.stats_date, r.tag, r.artist, r.fetched_at, r.status, try_cast(r.body AS JSON) AS j
  FROM artist_responses r JOIN calendar c ON r.attempt_id = c.final_attempt_id
),
artist_chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stats_date, tag, artist
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM (SELECT *, json_extract_string(j, '$.artist.stats.listeners') AS l,
                 json_extract_string(j, '$.artist.stats.playcount') AS p
          FROM artist_parsed
          WHERE status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.error')
            AND json_type(j, '$.artist') = 'OBJECT')
    WHERE regexp_full_match(l, '[0-9]+') AND try_cast(l AS BIGINT) IS NOT NULL
      AND regexp_full_match(p, '[0-9]+') AND try_cast(p AS BIGINT) IS NOT NULL)
  WHERE rn = 1
),
staged_artists AS (
  SELECT c.name,
         array_to_string(list_transform(string_split(replace(c.tag, '+', ' '), ' '),
                         lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS tag,
         CAST(a.l AS BIGINT) AS listeners, CAST(a.p AS BIGINT) AS playcount,
         c.rank, c.stats_date
  FROM chart c JOIN artist_chosen a ON a.stats_date = c.stats_date AND a.tag = c.tag AND a.artist = c.name
),
track_parsed AS (
  SELECT r.response_id, r.stats_date, r.tag, r.artist, r.fetched_at, r.status, try_cast(r.body AS JSON) AS j
  FROM track_responses r JOIN calendar c ON r.attempt_id = c.final_attempt_id
),
track_chosen AS (
  SELECT * FROM (
    SELECT *, json_extract(j, '$.toptracks.track') AS lst,
           row_number() OVER (PARTITION BY stats_date, tag, artist ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM track_parsed
    WHERE status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.error')
      AND json_type(j, '$.toptracks.track') IN ('ARRAY', 'OBJECT'))
  WHERE rn = 1 AND (stats_date, tag, artist) IN (SELECT stats_date, tag, artist FROM chart_keys)
),
track_elements AS (
  SELECT stats_date, artist, response_id, unnest(l) AS e
  FROM (SELECT stats_date, artist, response_id,
               CASE WHEN json_type(lst) = 'ARRAY' THEN CAST(lst AS JSON[]) ELSE [lst] END AS l
        FROM track_chosen)
),
track_candidates AS (
  SELECT stats_date, artist, name AS raw_name,
         CASE WHEN length(name) > 80 THEN left(name, 80) || '...' ELSE name END AS name,
         CAST(p AS BIGINT) AS playcount, CAST(l AS BIGINT) AS listeners, CAST(rk AS INTEGER) AS rank
  FROM (SELECT stats_date, artist,
               json_extract_string(e, '$.name') AS name,
               json_extract_string(e, '$.playcount') AS p,
               json_extract_string(e, '$.listeners') AS l,
               json_extract_string(e, '$."@attr".rank') AS rk
        FROM track_elements)
  WHERE name IS NOT NULL
    AND regexp_full_match(p, '[0-9]+') AND try_cast(p AS BIGINT) IS NOT NULL
    AND regexp_full_match(l, '[0-9]+') AND try_cast(l AS BIGINT) IS NOT NULL
    AND regexp_full_match(rk, '[0-9]+') AND try_cast(rk AS INTEGER) IS NOT NULL
),
staged_tracks AS (
  SELECT name, playcount, listeners, rank, stats_date, artist FROM (
    SELECT *, row_number() OVER (PARTITION BY stats_date, artist, name
                                 ORDER BY playcount DESC, listeners DESC, rank ASC) AS rn
    FROM track_candidates)
  WHERE rn = 1
),
album_parsed AS (
  SELECT r.response_id, r.stats_date, r.tag, r.artist, r.fetched_at, r.status, try_cast(r.body AS JSON) AS j
  FROM album_responses r JOIN calendar c ON r.attempt_id = c.final_attempt_id
),
album_chosen AS (
  SELECT * FROM (
    SELECT *, json_extract(j, '$.topalbums.album') AS lst,
           row_number() OVER (PARTITION BY stats_date, tag, artist ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM album_parsed
    WHERE status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.error')
      AND json_type(j, '$.topalbums.album') IN ('ARRAY', 'OBJECT'))
  WHERE rn = 1 AND (stats_date, tag, artist) IN (SELECT stats_date, tag, artist FROM chart_keys)
),
album_candidates AS (
  SELECT stats_date, artist, json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.playcount') AS p
  FROM (SELECT stats_date, artist, unnest(CASE WHEN json_type(lst) = 'ARRAY' THEN CAST(lst AS JSON[]) ELSE [lst] END) AS e
        FROM album_chosen)
),
staged_albums AS (
  SELECT name, max(CAST(p AS BIGINT)) AS playcount, stats_date, artist
  FROM album_candidates
  WHERE name IS NOT NULL AND regexp_full_match(p, '[0-9]+') AND try_cast(p AS BIGINT) IS NOT NULL
  GROUP BY stats_date, artist, name
)
"""

RUN_CALENDAR_SQL = "WITH " + STAGING_CTES + """
SELECT run_date, final_attempt_id, attempts, run_seq, late FROM calendar
"""

EXTRACT_TAG_CHARTS_SQL = "WITH " + STAGING_CTES + """
SELECT stats_date, tag, rank, name, url, mbid FROM chart
"""

STAGE_ARTISTS_DAILY_SQL = "WITH " + STAGING_CTES + """
SELECT name, tag, listeners, playcount, rank, stats_date FROM staged_artists
"""

STAGE_TRACKS_DAILY_SQL = "WITH " + STAGING_CTES + """
SELECT name, playcount, listeners, rank, stats_date, artist FROM staged_tracks
"""

STAGE_ALBUMS_DAILY_SQL = "WITH " + STAGING_CTES + """
SELECT name, playcount, stats_date, artist FROM staged_albums
"""

# Form-URL encoding in DuckDB: its url_encode writes a space as %20 and keeps
# '~'; form encoding writes '+' and encodes '~'.
_FORM = "replace(replace(url_encode({0}), '%20', '+'), '~', '%7E')"

PLAN_API_REQUESTS_SQL = "WITH " + STAGING_CTES + """,
names AS (SELECT stats_date, name AS artist, count(*) AS n FROM chart GROUP BY ALL),
methods AS (SELECT * FROM (VALUES ('artist.getinfo'), ('artist.gettoptracks'), ('artist.gettopalbums')) m(method))
SELECT stats_date, method, artist, """ + _FORM.format("artist") + """ AS request_arg, CAST(n AS BIGINT) AS n_chart_rows
FROM names, methods
"""

REQUEST_ARG_CHECK_SQL = """
WITH pairs AS (
  SELECT artist, request_arg FROM artist_responses
  UNION SELECT artist, request_arg FROM track_responses
  UNION SELECT artist, request_arg FROM album_responses
)
SELECT artist, request_arg, """ + _FORM.format("artist") + """ AS expected_arg,
       request_arg = """ + _FORM.format("artist") + """ AS arg_ok,
       replace(replace(artist, '&', ''), ' ', '+') AS legacy_arg,
       replace(replace(artist, '&', ''), ' ', '+') <> """ + _FORM.format("artist") + """ AS legacy_differs
FROM pairs
"""

QUARANTINE_REJECTED_RESPONSES_SQL = "WITH " + STAGING_CTES + r""",
bad_chart AS (
  SELECT DISTINCT 'chart' AS method, response_id, stats_date, tag, CAST(NULL AS VARCHAR) AS artist, status,
    CASE WHEN status IS NULL OR body IS NULL THEN 'no_body'
         WHEN status <> 200 THEN 'http_error'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
         WHEN json_exists(j, '$.error') THEN 'api_error'
         WHEN coalesce(json_type(j, '$.topartists.artist'), '') NOT IN ('ARRAY', 'OBJECT') THEN 'bad_shape'
         WHEN list_bool_or(list_transform(
                CASE WHEN json_type(j, '$.topartists.artist') = 'ARRAY' THEN CAST(json_extract(j, '$.topartists.artist') AS JSON[])
                     ELSE [json_extract(j, '$.topartists.artist')] END,
                lambda e: json_extract_string(e, '$.name') IS NULL)) THEN 'bad_value'
    END AS reason
  FROM chart_parsed
),
bad_artist AS (
  SELECT DISTINCT 'artist' AS method, response_id, stats_date, tag, artist, status,
    CASE WHEN status IS NULL OR response_id IN (SELECT response_id FROM artist_responses WHERE body IS NULL) THEN 'no_body'
         WHEN status <> 200 THEN 'http_error'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
         WHEN json_exists(j, '$.error') THEN 'api_error'
         WHEN coalesce(json_type(j, '$.artist'), '') <> 'OBJECT' THEN 'bad_shape'
         WHEN NOT (coalesce(regexp_full_match(json_extract_string(j, '$.artist.stats.listeners'), '[0-9]+'), FALSE)
                   AND try_cast(json_extract_string(j, '$.artist.stats.listeners') AS BIGINT) IS NOT NULL
                   AND coalesce(regexp_full_match(json_extract_string(j, '$.artist.stats.playcount'), '[0-9]+'), FALSE)
                   AND try_cast(json_extract_string(j, '$.artist.stats.playcount') AS BIGINT) IS NOT NULL) THEN 'bad_value'
    END AS reason
  FROM artist_parsed
),
bad_list AS (
  SELECT DISTINCT method, response_id, stats_date, tag, artist, status,
    CASE WHEN status IS NULL OR no_body THEN 'no_body'
         WHEN status <> 200 THEN 'http_error'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
         WHEN json_exists(j, '$.error') THEN 'api_error'
         WHEN coalesce(json_type(lst), '') NOT IN ('ARRAY', 'OBJECT') THEN 'bad_shape'
         WHEN list_bool_or(list_transform(
                CASE WHEN json_type(lst) = 'ARRAY' THEN CAST(lst AS JSON[]) ELSE [lst] END,
                lambda e: json_extract_string(e, '$.name') IS NULL
                  OR NOT coalesce(regexp_full_match(json_extract_string(e, '$.playcount'), '[0-9]+'), FALSE)
                  OR try_cast(json_extract_string(e, '$.playcount') AS BIGINT) IS NULL
                  OR (method = 'tracks' AND (
                        NOT coalesce(regexp_full_match(json_extract_string(e, '$.listeners'), '[0-9]+'), FALSE)
                        OR try_cast(json_extract_string(e, '$.listeners') AS BIGINT) IS NULL
                        OR NOT coalesce(regexp_full_match(json_extract_string(e, '$."@attr".rank'), '[0-9]+'), FALSE)
                        OR try_cast(json_extract_string(e, '$."@attr".rank') AS INTEGER) IS NULL)))) THEN 'bad_value'
    END AS reason
  FROM (
    SELECT 'tracks' AS method, p.*, json_extract(j, '$.toptracks.track') AS lst, r.body IS NULL AS no_body
    FROM track_parsed p JOIN (SELECT DISTINCT response_id, body FROM track_responses) r USING (response_id)
    UNION ALL
    SELECT 'albums', p.*, json_extract(j, '$.topalbums.album'), r.body IS NULL
    FROM album_parsed p JOIN (SELECT DISTINCT response_id, body FROM album_responses) r USING (response_id)
  )
),
used AS (
  SELECT 'chart' AS method, stats_date, tag, CAST(NULL AS VARCHAR) AS artist, response_id AS used_id FROM chart_chosen
  UNION ALL SELECT 'artist', stats_date, tag, artist, response_id FROM artist_chosen
    WHERE (stats_date, tag, artist) IN (SELECT stats_date, tag, artist FROM chart_keys)
  UNION ALL SELECT 'tracks', stats_date, tag, artist, response_id FROM track_chosen
  UNION ALL SELECT 'albums', stats_date, tag, artist, response_id FROM album_chosen
),
bad AS (SELECT * FROM bad_chart UNION ALL SELECT * FROM bad_artist UNION ALL SELECT * FROM bad_list)
SELECT b.method, b.response_id, b.stats_date, b.tag, b.artist, b.status, b.reason,
       coalesce(u.used_id IS NOT NULL AND u.used_id <> b.response_id, FALSE) AS superseded
FROM bad b LEFT JOIN used u ON u.method = b.method AND u.stats_date = b.stats_date AND u.tag = b.tag
  AND u.artist IS NOT DISTINCT FROM b.artist
WHERE b.reason IS NOT NULL
"""

ARTIST_NAME_MISMATCHES_SQL = "WITH " + STAGING_CTES + r""",
used AS (
  SELECT stats_date, tag, artist, json_extract_string(j, '$.artist.name') AS response_name FROM artist_chosen
  WHERE (stats_date, tag, artist) IN (SELECT stats_date, tag, artist FROM chart_keys)
)
SELECT stats_date, tag, artist AS chart_name, response_name,
       lower(artist) = lower(response_name) AS case_only,
       regexp_replace(trim(artist), '\s+', ' ', 'g') = regexp_replace(trim(response_name), '\s+', ' ', 'g') AS space_only
FROM used WHERE response_name IS DISTINCT FROM artist
"""

EXPLAIN_STAGING_GAPS_SQL = "WITH " + STAGING_CTES + r""",
expected AS (
  SELECT DISTINCT run_date AS stats_date, 'chart' AS method, tag, CAST(NULL AS VARCHAR) AS artist
  FROM calendar, chart_tags WHERE enabled AND tag IS NOT NULL
  UNION ALL
  SELECT stats_date, method, tag, artist FROM chart_keys, (VALUES ('artist'), ('tracks'), ('albums')) m(method)
),
answers AS (
  SELECT 'chart' AS method, stats_date, tag, NULL AS artist FROM chart_parsed
  UNION SELECT 'artist', stats_date, tag, artist FROM artist_parsed
  UNION SELECT 'tracks', stats_date, tag, artist FROM track_parsed
  UNION SELECT 'albums', stats_date, tag, artist FROM album_parsed
),
used AS (
  SELECT 'chart' AS method, stats_date, tag, NULL AS artist, lst FROM chart_chosen
  UNION ALL SELECT 'artist', stats_date, tag, artist, NULL FROM artist_chosen
  UNION ALL SELECT 'tracks', stats_date, tag, artist, lst FROM track_chosen
  UNION ALL SELECT 'albums', stats_date, tag, artist, lst FROM album_chosen
),
lists AS (
  SELECT *, CASE WHEN json_type(lst) = 'ARRAY' THEN CAST(lst AS JSON[]) ELSE [lst] END AS l FROM used WHERE method <> 'artist'
),
elements AS (
  SELECT stats_date, method, tag, artist, i AS position, l[i] AS e FROM lists, LATERAL (SELECT unnest(range(1, len(lists.l) + 1)) AS i)
),
faults AS (
  SELECT stats_date, method, tag, artist, CAST(position AS INTEGER) AS position,
    CASE WHEN json_extract_string(e, '$.name') IS NULL THEN 'no_name'
         WHEN method = 'chart' THEN NULL
         WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$.playcount'), '[0-9]+'), FALSE)
              OR try_cast(json_extract_string(e, '$.playcount') AS BIGINT) IS NULL THEN 'bad_playcount'
         WHEN method = 'albums' THEN NULL
         WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$.listeners'), '[0-9]+'), FALSE)
              OR try_cast(json_extract_string(e, '$.listeners') AS BIGINT) IS NULL THEN 'bad_listeners'
         WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$."@attr".rank'), '[0-9]+'), FALSE)
              OR try_cast(json_extract_string(e, '$."@attr".rank') AS INTEGER) IS NULL THEN 'bad_rank' END AS reason,
    json_extract_string(e, '$.name') AS element_name
  FROM elements
)
SELECT x.stats_date, x.method, x.tag, x.artist, 0 AS position,
  CASE WHEN EXISTS (SELECT 1 FROM answers a WHERE a.method = x.method AND a.stats_date = x.stats_date AND a.tag = x.tag
                    AND a.artist IS NOT DISTINCT FROM x.artist) THEN 'unusable_answer' ELSE 'no_answer' END AS reason,
  NULL AS element_name
FROM expected x
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.method = x.method AND u.stats_date = x.stats_date AND u.tag = x.tag
                  AND u.artist IS NOT DISTINCT FROM x.artist)
UNION ALL
SELECT * FROM faults WHERE reason IS NOT NULL
"""
