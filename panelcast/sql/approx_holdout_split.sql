-- Test rows by hash threshold: first 8 hex digits below 0.2 * 2^32.
WITH raw AS (
    SELECT g.*, r.player_id AS PlayerId, r.full_name AS PlayerName
    FROM game_logs g
    JOIN roster r ON g.Player_ID = r.player_id AND r.is_active
    WHERE g.season IN ('2022-23', '2023-24', '2024-25')
), staged AS (
    SELECT raw.* REPLACE (CASE
            WHEN regexp_full_match(GAME_DATE, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC) [1-9][0-9]?, [0-9]{4}')
                THEN strptime(GAME_DATE, '%b %-d, %Y')
            WHEN regexp_full_match(GAME_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strptime(GAME_DATE, '%Y-%m-%d')
        END AS GAME_DATE),
        CAST(contains(MATCHUP, 'vs') AS INTEGER) AS _home,
        regexp_replace(
            CASE WHEN contains(MATCHUP, 'vs.') THEN string_split(MATCHUP, 'vs.')[-1]
                 ELSE string_split(MATCHUP, '@')[-1] END,
            '^\s+|\s+$', '', 'g') AS _opp,
        CAST(PTS AS DOUBLE) AS _pts,
        CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS _min
    FROM raw
), rated AS (
    SELECT *, CASE WHEN _pts IS NULL OR _min IS NULL THEN NULL
                   WHEN _min <> 0 THEN _pts / _min
                   WHEN _pts > 0 THEN 0.0 END AS _rate
    FROM staged
), features AS (
    SELECT * EXCLUDE (_home, _opp, _pts, _min, _rate),
        _home AS isHomeGame,
        _opp AS opponentTeamAbbreviation,
        CASE WHEN count(_pts) OVER w5 = 5 THEN avg(_pts) OVER w5 END AS pointsLast5,
        CASE WHEN count(_min) OVER w5 = 5 THEN avg(_min) OVER w5 END AS minutesLast5,
        CASE WHEN count(_pts) OVER w10 = 10 THEN avg(_pts) OVER w10 END AS pointsLast10,
        CASE WHEN count(_min) OVER w10 = 10 THEN avg(_min) OVER w10 END AS minutesLast10,
        _rate AS pointsPerMinute,
        CASE WHEN count(_rate) OVER w5 = 5 THEN avg(_rate) OVER w5 END AS pointsPerMinuteLast5,
        CASE WHEN count(_rate) OVER w10 = 10 THEN avg(_rate) OVER w10 END AS pointsPerMinuteLast10,
        CASE WHEN _opp IS NOT NULL AND count(_pts) OVER w3 = 3 THEN avg(_pts) OVER w3 END AS pointsVsOpponentLast3,
        CASE WHEN _opp IS NOT NULL AND count(_min) OVER w3 = 3 THEN avg(_min) OVER w3 END AS minutesVsOpponentLast3,
        lead(_pts) OVER w AS pointsNextGame
    FROM rated
    WINDOW w AS (PARTITION BY PlayerId ORDER BY GAME_DATE ASC NULLS LAST, row_id),
           w5 AS (PARTITION BY PlayerId ORDER BY GAME_DATE ASC NULLS LAST, row_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY PlayerId ORDER BY GAME_DATE ASC NULLS LAST, row_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w3 AS (PARTITION BY PlayerId, _opp ORDER BY GAME_DATE ASC NULLS LAST, row_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
complete AS (
    SELECT row_id, PlayerId, PlayerName, pointsLast10, minutesLast10, pointsPerMinuteLast10,
           pointsVsOpponentLast3, minutesVsOpponentLast3, isHomeGame, CAST(PTS AS DOUBLE) AS PTS
    FROM features
    WHERE PTS IS NOT NULL AND pointsLast10 IS NOT NULL AND minutesLast10 IS NOT NULL
      AND pointsPerMinuteLast10 IS NOT NULL AND pointsVsOpponentLast3 IS NOT NULL
      AND minutesVsOpponentLast3 IS NOT NULL AND isHomeGame IS NOT NULL
)
SELECT row_id, PlayerId,
       CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993459 AS is_test
FROM complete
