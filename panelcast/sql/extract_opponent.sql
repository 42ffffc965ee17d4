-- Opponent: text after the last 'vs.', else after the last '@', outer white space removed.
SELECT row_id, MATCHUP,
       regexp_replace(
           CASE WHEN contains(MATCHUP, 'vs.') THEN string_split(MATCHUP, 'vs.')[-1]
                ELSE string_split(MATCHUP, '@')[-1] END,
           '^\s+|\s+$', '', 'g') AS opponentTeamAbbreviation
FROM game_logs
