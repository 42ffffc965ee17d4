-- Display names, outer white space removed, held by two or more roster rows.
SELECT regexp_replace(full_name, '^\s+|\s+$', '', 'g') AS name,
       count(*) AS players,
       list_sort(list(player_id)) AS player_ids
FROM roster
GROUP BY 1
HAVING count(*) >= 2
