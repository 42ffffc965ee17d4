-- Rows in both stage tables, with one exact hash split: ceil(n/5) smallest md5('42:' || row_id) are test.
WITH RECURSIVE b AS (
    SELECT row_id, Player_ID,
           row_number() OVER (
               PARTITION BY Player_ID
               ORDER BY CASE
                   WHEN regexp_full_match(GAME_DATE, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC) [1-9][0-9]?, [0-9]{4}')
                       THEN strptime(GAME_DATE, '%b %-d, %Y')
                   WHEN regexp_full_match(GAME_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN strptime(GAME_DATE, '%Y-%m-%d')
               END ASC NULLS LAST, row_id) AS k,
           CASE WHEN MIN <> 0 AND NOT isnan(MIN) THEN CAST(PTS AS DOUBLE) / MIN END AS x1,
           CASE WHEN MIN <> 0 AND NOT isnan(MIN) THEN CAST(FGA AS DOUBLE) / MIN END AS x2,
           CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS x3,
           CAST(contains(MATCHUP, 'vs') AS INTEGER) AS isHomeGame,
           CAST(PTS AS DOUBLE) AS pts
    FROM game_logs
),
s AS (
    SELECT Player_ID, k, row_id,
           x1 AS m1, CASE WHEN x1 IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END AS w1,
           x2 AS m2, CASE WHEN x2 IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END AS w2,
           x3 AS m3, CASE WHEN x3 IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END AS w3
    FROM b WHERE k = 1
    UNION ALL
    SELECT b.Player_ID, b.k, b.row_id,
           CASE WHEN s.m1 IS NULL THEN b.x1 WHEN b.x1 IS NULL THEN s.m1
                ELSE (s.w1 * (CAST(9 AS DOUBLE) / 11) * s.m1 + (CAST(2 AS DOUBLE) / 11) * b.x1) / (s.w1 * (CAST(9 AS DOUBLE) / 11) + CAST(2 AS DOUBLE) / 11) END,
           CASE WHEN s.m1 IS NULL THEN (CASE WHEN b.x1 IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END)
                WHEN b.x1 IS NULL THEN s.w1 * (CAST(9 AS DOUBLE) / 11) ELSE CAST(1 AS DOUBLE) END,
           CASE WHEN s.m2 IS NULL THEN b.x2 WHEN b.x2 IS NULL THEN s.m2
                ELSE (s.w2 * (CAST(9 AS DOUBLE) / 11) * s.m2 + (CAST(2 AS DOUBLE) / 11) * b.x2) / (s.w2 * (CAST(9 AS DOUBLE) / 11) + CAST(2 AS DOUBLE) / 11) END,
           CASE WHEN s.m2 IS NULL THEN (CASE WHEN b.x2 IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END)
                WHEN b.x2 IS NULL THEN s.w2 * (CAST(9 AS DOUBLE) / 11) ELSE CAST(1 AS DOUBLE) END,
           CASE WHEN s.m3 IS NULL THEN b.x3 WHEN b.x3 IS NULL THEN s.m3
                ELSE (s.w3 * (CAST(9 AS DOUBLE) / 11) * s.m3 + (CAST(2 AS DOUBLE) / 11) * b.x3) / (s.w3 * (CAST(9 AS DOUBLE) / 11) + CAST(2 AS DOUBLE) / 11) END,
           CASE WHEN s.m3 IS NULL THEN (CASE WHEN b.x3 IS NULL THEN NULL ELSE CAST(1 AS DOUBLE) END)
                WHEN b.x3 IS NULL THEN s.w3 * (CAST(9 AS DOUBLE) / 11) ELSE CAST(1 AS DOUBLE) END
    FROM s JOIN b ON b.Player_ID = s.Player_ID AND b.k = s.k + 1
),
h AS (
    SELECT b.row_id, b.Player_ID, b.isHomeGame, b.pts AS PTS, b.x1 AS pointsPerMinute, b.x3 AS MIN,
           lag(s.m1) OVER w AS ewmPointsPerMinute,
           lag(s.m2) OVER w AS ewmUsagePerMinute,
           lag(s.m3) OVER w AS ewmMinutes,
           avg(b.x1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS careerPointsPerMinute,
           avg(b.x3) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS careerMinutes,
           CASE WHEN count(b.x3) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5
                THEN stddev_samp(b.x3) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS minutesStdLast5
    FROM b JOIN s USING (row_id)
    WINDOW w AS (PARTITION BY b.Player_ID ORDER BY b.k)
)
, aligned AS (SELECT *, md5('42:' || CAST(row_id AS VARCHAR)) AS hh FROM h WHERE ewmPointsPerMinute IS NOT NULL AND ewmUsagePerMinute IS NOT NULL AND ewmMinutes IS NOT NULL AND careerPointsPerMinute IS NOT NULL AND isHomeGame IS NOT NULL AND pointsPerMinute IS NOT NULL AND ewmMinutes IS NOT NULL AND minutesStdLast5 IS NOT NULL AND careerMinutes IS NOT NULL AND isHomeGame IS NOT NULL AND MIN IS NOT NULL)
SELECT row_id, Player_ID,
       row_number() OVER (ORDER BY hh, row_id) <= (SELECT (count(*) + 4) // 5 FROM aligned) AS is_test,
       PTS, pointsPerMinute, MIN
FROM aligned
