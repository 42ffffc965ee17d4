-- Per player and season: games, games played, points, means and points per minute as a ratio of sums.
WITH raw AS (
    SELECT g.*, r.player_id AS PlayerId, r.full_name AS PlayerName
    FROM game_logs g
    JOIN roster r ON g.Player_ID = r.player_id AND r.is_active
    WHERE g.season IN ('2022-23', '2023-24', '2024-25')
), latest AS (
    SELECT * FROM raw
    QUALIFY row_number() OVER (PARTITION BY PlayerId, Game_ID ORDER BY landed_at DESC, extract_id DESC, row_id DESC) = 1
), b AS (
    SELECT PlayerId, PlayerName, season, CAST(PTS AS DOUBLE) AS p,
           CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS m
    FROM latest
), agg AS (
    SELECT PlayerId, any_value(PlayerName) AS PlayerName, season,
           count(*) AS games,
           CAST(sum(CASE WHEN m > 0 THEN 1 ELSE 0 END) AS BIGINT) AS games_played,
           sum(p) AS points, avg(p) AS mean_points, avg(m) AS mean_minutes,
           sum(CASE WHEN m > 0 THEN p END) AS pp,
           sum(CASE WHEN m > 0 AND p IS NOT NULL THEN m END) AS pm
    FROM b GROUP BY PlayerId, season
)
SELECT PlayerId, PlayerName, season, games, games_played, points, mean_points, mean_minutes,
       CASE WHEN pm > 0 THEN pp / pm END AS points_per_minute
FROM agg
