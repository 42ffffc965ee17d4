-- Mean points and minutes over the last 5 and 10 games, and over those of the same season, full windows only.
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
SELECT row_id, Player_ID, season,
       CASE WHEN count(pts) OVER w5 = 5 THEN avg(pts) OVER w5 END AS pointsLast5,
       CASE WHEN count(mins) OVER w5 = 5 THEN avg(mins) OVER w5 END AS minutesLast5,
       CASE WHEN count(pts) OVER w10 = 10 THEN avg(pts) OVER w10 END AS pointsLast10,
       CASE WHEN count(mins) OVER w10 = 10 THEN avg(mins) OVER w10 END AS minutesLast10,
       CASE WHEN count(pts) OVER s5 = 5 THEN avg(pts) OVER s5 END AS seasonPointsLast5,
       CASE WHEN count(mins) OVER s5 = 5 THEN avg(mins) OVER s5 END AS seasonMinutesLast5,
       CASE WHEN count(pts) OVER s10 = 10 THEN avg(pts) OVER s10 END AS seasonPointsLast10,
       CASE WHEN count(mins) OVER s10 = 10 THEN avg(mins) OVER s10 END AS seasonMinutesLast10
FROM b
WINDOW w5 AS (PARTITION BY Player_ID ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY Player_ID ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       s5 AS (PARTITION BY Player_ID, season ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       s10 AS (PARTITION BY Player_ID, season ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
