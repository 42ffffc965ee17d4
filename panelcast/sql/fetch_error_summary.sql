-- Fetcher requests per season, outcome and HTTP status.
SELECT season, status, http_status,
       count(*) AS requests,
       count(DISTINCT player_id) AS players,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM fetch_log
GROUP BY season, status, http_status
