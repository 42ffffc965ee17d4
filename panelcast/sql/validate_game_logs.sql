-- One row per rule a game-log line breaks.
WITH b AS (
    SELECT g.*,
           CASE
               WHEN regexp_full_match(GAME_DATE, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC) [1-9][0-9]?, [0-9]{4}')
                   THEN strptime(GAME_DATE, '%b %-d, %Y')
               WHEN regexp_full_match(GAME_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN strptime(GAME_DATE, '%Y-%m-%d')
           END AS d,
           CAST(PTS AS DOUBLE) AS pts,
           CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS mins
    FROM game_logs g
), flags AS (
    SELECT row_id, Player_ID, [
        CASE WHEN d IS NULL THEN 'bad_date' END,
        CASE WHEN MATCHUP IS NULL
               OR NOT regexp_full_match(regexp_replace(MATCHUP, '^\s+|\s+$', '', 'g'), '[A-Z]{3} (vs\.|@) [A-Z]{3}')
             THEN 'bad_matchup' END,
        CASE WHEN MIN IS NULL OR isnan(MIN) OR MIN < 0 THEN 'bad_minutes' END,
        CASE WHEN PTS IS NULL OR PTS < 0 THEN 'bad_points' END,
        CASE WHEN MIN = 0 AND PTS > 0 THEN 'points_without_minutes' END,
        CASE WHEN Player_ID NOT IN (SELECT player_id FROM roster) THEN 'unknown_player' END
    ] AS rules
    FROM b
)
SELECT row_id, Player_ID, rule
FROM (SELECT row_id, Player_ID, unnest(rules) AS rule FROM flags)
WHERE rule IS NOT NULL
