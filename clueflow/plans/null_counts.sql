-- Missing values (null, or NaN in double columns) per column of the event table.
SELECT column_name, missing, (SELECT count(*) FROM game_events) AS row_count
FROM (
    SELECT 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS missing FROM game_events UNION ALL
    SELECT 'event_index', count(*) FILTER (WHERE event_index IS NULL) FROM game_events UNION ALL
    SELECT 'elapsed_time', count(*) FILTER (WHERE elapsed_time IS NULL) FROM game_events UNION ALL
    SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL) FROM game_events UNION ALL
    SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM game_events UNION ALL
    SELECT 'level', count(*) FILTER (WHERE level IS NULL) FROM game_events UNION ALL
    SELECT 'page', count(*) FILTER (WHERE page IS NULL OR isnan(page)) FROM game_events UNION ALL
    SELECT 'room_coor_x', count(*) FILTER (WHERE room_coor_x IS NULL OR isnan(room_coor_x)) FROM game_events UNION ALL
    SELECT 'room_coor_y', count(*) FILTER (WHERE room_coor_y IS NULL OR isnan(room_coor_y)) FROM game_events UNION ALL
    SELECT 'screen_coor_x', count(*) FILTER (WHERE screen_coor_x IS NULL OR isnan(screen_coor_x)) FROM game_events UNION ALL
    SELECT 'screen_coor_y', count(*) FILTER (WHERE screen_coor_y IS NULL OR isnan(screen_coor_y)) FROM game_events UNION ALL
    SELECT 'hover_duration', count(*) FILTER (WHERE hover_duration IS NULL OR isnan(hover_duration)) FROM game_events UNION ALL
    SELECT 'text', count(*) FILTER (WHERE text IS NULL) FROM game_events UNION ALL
    SELECT 'fqid', count(*) FILTER (WHERE fqid IS NULL) FROM game_events UNION ALL
    SELECT 'room_fqid', count(*) FILTER (WHERE room_fqid IS NULL) FROM game_events UNION ALL
    SELECT 'text_fqid', count(*) FILTER (WHERE text_fqid IS NULL) FROM game_events UNION ALL
    SELECT 'fullscreen', count(*) FILTER (WHERE fullscreen IS NULL) FROM game_events UNION ALL
    SELECT 'hq', count(*) FILTER (WHERE hq IS NULL) FROM game_events UNION ALL
    SELECT 'music', count(*) FILTER (WHERE music IS NULL) FROM game_events UNION ALL
    SELECT 'level_group', count(*) FILTER (WHERE level_group IS NULL) FROM game_events UNION ALL
    SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM game_events
)
