-- Requested (active player, season) units with no landed rows, with their request history.
WITH units AS (
    SELECT r.player_id, s.season
    FROM roster r, (VALUES ('2022-23'), ('2023-24'), ('2024-25')) s(season)
    WHERE r.is_active
),
missing AS (
    SELECT u.* FROM units u
    WHERE NOT EXISTS (
        SELECT 1 FROM game_logs g WHERE g.Player_ID = u.player_id AND g.season = u.season
    )
),
attempts AS (
    SELECT player_id, season, count(*) AS attempts,
           sum(CASE WHEN status = 'error' THEN 1 ELSE 0 END) AS errors,
           arg_max({'s': status, 'h': http_status, 'e': error}, (requested_at, attempt_id)) AS last
    FROM fetch_log
    GROUP BY player_id, season
)
SELECT m.player_id, m.season,
       CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(a.errors, 0) AS BIGINT) AS errors,
       a.last.s AS last_status, a.last.h AS last_http_status, a.last.e AS last_error
FROM missing m
LEFT JOIN attempts a ON a.player_id = m.player_id AND a.season = m.season
