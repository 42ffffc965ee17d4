-- Each player's games numbered in history order: date, missing dates last, then row_id.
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
)
SELECT row_id, Player_ID, d AS game_date,
       row_number() OVER (PARTITION BY Player_ID ORDER BY d ASC NULLS LAST, row_id) AS game_number
FROM b
