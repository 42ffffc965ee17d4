-- Lines of each (player, season)'s latest landed extract (ties to the larger extract id).
WITH extracts AS (
    SELECT extract_id, Player_ID, season, max(landed_at) AS landed_at
    FROM game_logs GROUP BY ALL
),
current AS (
    SELECT Player_ID, season, arg_max(extract_id, (landed_at, extract_id)) AS extract_id
    FROM extracts GROUP BY Player_ID, season
)
SELECT g.* FROM game_logs g
WHERE (g.Player_ID, g.season, g.extract_id) IN (SELECT (Player_ID, season, extract_id) FROM current)
