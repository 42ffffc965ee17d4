-- Mean points and minutes over the last 3 meetings with the same opponent, current included.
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
), o AS (
    SELECT *, regexp_replace(
                  CASE WHEN contains(MATCHUP, 'vs.') THEN string_split(MATCHUP, 'vs.')[-1]
                       ELSE string_split(MATCHUP, '@')[-1] END,
                  '^\s+|\s+$', '', 'g') AS opp
    FROM b
)
SELECT row_id, Player_ID, opp AS opponentTeamAbbreviation,
       CASE WHEN opp IS NOT NULL AND count(pts) OVER w3 = 3 THEN avg(pts) OVER w3 END AS pointsVsOpponentLast3,
       CASE WHEN opp IS NOT NULL AND count(mins) OVER w3 = 3 THEN avg(mins) OVER w3 END AS minutesVsOpponentLast3
FROM o
WINDOW w3 AS (PARTITION BY Player_ID, opp ORDER BY d ASC NULLS LAST, row_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
