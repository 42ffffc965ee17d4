-- Career means of points per minute and minutes over all earlier games of the player.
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
), r AS (
    SELECT *, CASE WHEN mins <> 0 THEN pts / mins END AS rate FROM b
)
SELECT row_id, Player_ID,
       avg(rate) OVER w AS careerPointsPerMinute,
       avg(mins) OVER w AS careerMinutes
FROM r
WINDOW w AS (PARTITION BY Player_ID ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
