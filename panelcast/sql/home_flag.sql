-- 1 when the matchup contains the lower-case letters 'vs'.
SELECT row_id, MATCHUP, CAST(contains(MATCHUP, 'vs') AS INTEGER) AS isHomeGame
FROM game_logs
