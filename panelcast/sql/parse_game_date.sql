-- GAME_DATE text parsed to midnight of the written day.
SELECT row_id, GAME_DATE,
       CASE
           WHEN regexp_full_match(GAME_DATE, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC) [1-9][0-9]?, [0-9]{4}')
               THEN strptime(GAME_DATE, '%b %-d, %Y')
           WHEN regexp_full_match(GAME_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN strptime(GAME_DATE, '%Y-%m-%d')
       END AS parsed_date
FROM game_logs
