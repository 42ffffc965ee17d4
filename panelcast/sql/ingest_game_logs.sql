-- Raw log: lines of the default seasons for active roster players, stamped with id and name.
SELECT g.*, r.player_id AS PlayerId, r.full_name AS PlayerName
FROM game_logs g
JOIN roster r ON g.Player_ID = r.player_id AND r.is_active
WHERE g.season IN ('2022-23', '2023-24', '2024-25')
