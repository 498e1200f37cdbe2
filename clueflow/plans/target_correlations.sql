-- Per question, correlation of each numeric event column with the answer over its level group's events.
WITH parsed AS (
    SELECT regexp_extract(session_id, '^\s*([0-9]+)_[qQ]([0-9]+)\s*$', 1) AS s,
           regexp_extract(session_id, '^\s*([0-9]+)_[qQ]([0-9]+)\s*$', 2) AS qs, correct
    FROM question_labels
),
usable AS (
    SELECT TRY_CAST(s AS BIGINT) AS session_id, TRY_CAST(qs AS INTEGER) AS q, correct FROM parsed
    WHERE s <> '' AND correct IN (0, 1)
),
clean AS (
    SELECT session_id, q, min(correct) AS correct,
           CASE WHEN q <= 3 THEN '0-4' WHEN q <= 13 THEN '5-12' ELSE '13-22' END AS level_group
    FROM usable
    WHERE session_id IS NOT NULL AND q BETWEEN 1 AND 18
    GROUP BY session_id, q HAVING min(correct) = max(correct)
),
ev AS (
    SELECT DISTINCT session_id, event_index, level_group,
           CAST(elapsed_time AS DOUBLE) AS elapsed_time, CAST(level AS DOUBLE) AS level, page,
           room_coor_x, room_coor_y, screen_coor_x, screen_coor_y, hover_duration,
           CAST(fullscreen AS DOUBLE) AS fullscreen, CAST(hq AS DOUBLE) AS hq, CAST(music AS DOUBLE) AS music
    FROM game_events
),
u AS (FROM ev UNPIVOT INCLUDE NULLS (x FOR column_name IN (elapsed_time, level, page, room_coor_x, room_coor_y,
      screen_coor_x, screen_coor_y, hover_duration, fullscreen, hq, music))),
j AS (SELECT c.q, u.column_name, u.x, CAST(c.correct AS DOUBLE) AS y FROM u JOIN clean c USING (session_id, level_group)),
p AS (
    SELECT q, column_name, count(x) AS n, corr(x, y) AS corr,
           min(x) = max(x) OR min(y) FILTER (x IS NOT NULL) = max(y) FILTER (x IS NOT NULL) AS flat
    FROM j GROUP BY q, column_name
),
s AS (SELECT q, column_name, n, CASE WHEN n < 2 OR flat THEN NULL ELSE corr END AS corr FROM p)
SELECT CAST(q AS INTEGER) AS q, column_name, n, corr,
       CAST(row_number() OVER (PARTITION BY q ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM s
