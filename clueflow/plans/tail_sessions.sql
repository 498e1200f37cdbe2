-- The 4,713 largest session keys.
SELECT DISTINCT session_id FROM game_events ORDER BY session_id DESC LIMIT 4713
