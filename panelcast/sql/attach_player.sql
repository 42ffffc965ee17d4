-- Game-log lines stamped with their roster player (any activity status).
SELECT g.row_id, g.Player_ID, r.player_id AS PlayerId, r.full_name AS PlayerName
FROM game_logs g
JOIN roster r ON g.Player_ID = r.player_id
