-- Every session against every level group of level_groups, with its distinct event count.
WITH ev AS (SELECT DISTINCT * FROM game_events),
counts AS (SELECT session_id, level_group, count(*) AS events FROM ev GROUP BY ALL),
grid AS (
    SELECT s.session_id, g.level_group
    FROM (SELECT DISTINCT session_id FROM ev) s, (SELECT level_group FROM level_groups) g
)
SELECT grid.session_id, grid.level_group,
       CAST(coalesce(counts.events, 0) AS BIGINT) AS events,
       coalesce(counts.events, 0) > 0 AS present
FROM grid LEFT JOIN counts USING (session_id, level_group)
