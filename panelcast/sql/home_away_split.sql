-- Each player's scoring at home and away over the ingested raw log.
WITH raw AS (
    SELECT g.*, r.player_id AS PlayerId, r.full_name AS PlayerName
    FROM game_logs g
    JOIN roster r ON g.Player_ID = r.player_id AND r.is_active
    WHERE g.season IN ('2022-23', '2023-24', '2024-25')
), latest AS (
    SELECT * FROM raw
    QUALIFY row_number() OVER (PARTITION BY PlayerId, Game_ID ORDER BY landed_at DESC, extract_id DESC, row_id DESC) = 1
), b AS (
    SELECT PlayerId, PlayerName, CAST(contains(MATCHUP, 'vs') AS INTEGER) AS h, CAST(PTS AS DOUBLE) AS p,
           CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS m
    FROM latest
)
SELECT PlayerId, any_value(PlayerName) AS PlayerName,
       CAST(sum(CASE WHEN h = 1 THEN 1 ELSE 0 END) AS BIGINT) AS home_games,
       CAST(sum(CASE WHEN h = 0 THEN 1 ELSE 0 END) AS BIGINT) AS away_games,
       avg(CASE WHEN h = 1 THEN p END) AS home_points,
       avg(CASE WHEN h = 0 THEN p END) AS away_points,
       avg(CASE WHEN h = 1 THEN m END) AS home_minutes,
       avg(CASE WHEN h = 0 THEN m END) AS away_minutes,
       avg(CASE WHEN h = 1 THEN p END) - avg(CASE WHEN h = 0 THEN p END) AS home_edge
FROM b
WHERE h IS NOT NULL
GROUP BY PlayerId
