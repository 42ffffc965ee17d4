-- Points and attempts per minute, missing whenever minutes are zero or missing.
WITH b AS (
    SELECT row_id, CAST(PTS AS DOUBLE) AS p, CAST(FGA AS DOUBLE) AS a,
           CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS m
    FROM game_logs
)
SELECT row_id,
       CASE WHEN m <> 0 THEN p / m END AS pointsPerMinute,
       CASE WHEN m <> 0 THEN a / m END AS usagePerMinute
FROM b
