-- Mean of per-game points per minute (zero-minute rule) over the last 5 and 10 games.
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
    SELECT *, CASE WHEN pts IS NULL OR mins IS NULL THEN NULL
                   WHEN mins <> 0 THEN pts / mins
                   WHEN pts > 0 THEN 0.0 END AS rate
    FROM b
)
SELECT row_id, Player_ID,
       CASE WHEN count(rate) OVER w5 = 5 THEN avg(rate) OVER w5 END AS pointsPerMinuteLast5,
       CASE WHEN count(rate) OVER w10 = 10 THEN avg(rate) OVER w10 END AS pointsPerMinuteLast10
FROM r
WINDOW w5 AS (PARTITION BY Player_ID ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY Player_ID ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
