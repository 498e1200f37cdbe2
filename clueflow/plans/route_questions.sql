-- Each question with the level group whose first_q..last_q range covers it.
SELECT CAST(q.range AS INTEGER) AS q, g.level_group
FROM range(1, 19) q JOIN level_groups g ON q.range BETWEEN g.first_q AND g.last_q
