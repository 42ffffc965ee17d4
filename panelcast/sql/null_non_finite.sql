-- NaN and infinities of the raw log's double columns replaced by null.
SELECT row_id,
       CASE WHEN isfinite(MIN) THEN MIN END AS MIN,
       CASE WHEN isfinite(FG_PCT) THEN FG_PCT END AS FG_PCT,
       CASE WHEN isfinite(FG3_PCT) THEN FG3_PCT END AS FG3_PCT,
       CASE WHEN isfinite(FT_PCT) THEN FT_PCT END AS FT_PCT
FROM game_logs
