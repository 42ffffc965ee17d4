-- Player-games landed more than once and whether the copies disagree on points.
SELECT Player_ID, Game_ID,
       count(*) AS lines,
       count(DISTINCT extract_id) AS extracts,
       count(DISTINCT PTS) AS distinct_pts,
       bool_or(PTS IS NULL) AS has_null_pts
FROM game_logs
GROUP BY Player_ID, Game_ID
HAVING count(*) >= 2
