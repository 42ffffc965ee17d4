-- Points per minute where positive points over zero minutes count as zero.
WITH b AS (
    SELECT row_id, CAST(PTS AS DOUBLE) AS p, CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS m
    FROM game_logs
)
SELECT row_id,
       CASE WHEN p IS NULL OR m IS NULL THEN NULL
            WHEN m <> 0 THEN p / m
            WHEN p > 0 THEN 0.0 END AS pointsPerMinute
FROM b
