-- One row per landed extract: owner, size, game-date range, lateness and whether it is current.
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
), per_unit AS (
    SELECT extract_id, Player_ID, season, max(landed_at) AS landed_at, count(*) AS lines,
           min(d) AS first_game_date, max(d) AS last_game_date
    FROM b GROUP BY extract_id, Player_ID, season
), per_extract AS (
    SELECT extract_id,
           arg_max(Player_ID, (lines, -Player_ID)) AS Player_ID,
           arg_max(season, (lines, -Player_ID)) AS season,
           max(landed_at) AS landed_at, sum(lines) AS lines,
           min(first_game_date) AS first_game_date, max(last_game_date) AS last_game_date
    FROM per_unit GROUP BY extract_id
), current AS (
    SELECT arg_max(extract_id, (landed_at, extract_id)) AS extract_id
    FROM per_unit GROUP BY Player_ID, season
)
SELECT p.extract_id, p.Player_ID, p.season, p.landed_at, CAST(p.lines AS BIGINT) AS lines, p.first_game_date, p.last_game_date,
       CAST(date_diff('day', CAST(p.last_game_date AS DATE), CAST(p.landed_at AS DATE)) AS INTEGER) AS days_late,
       p.extract_id IN (SELECT extract_id FROM current) AS is_current
FROM per_extract p
