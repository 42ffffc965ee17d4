-- The line of each active player's game that landed last.
SELECT g.*, r.player_id AS PlayerId, r.full_name AS PlayerName
FROM game_logs g
JOIN roster r ON g.Player_ID = r.player_id AND r.is_active
WHERE g.season IN ('2022-23', '2023-24', '2024-25')
QUALIFY row_number() OVER (PARTITION BY r.player_id, Game_ID ORDER BY landed_at DESC, extract_id DESC, row_id DESC) = 1
