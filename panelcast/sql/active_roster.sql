-- Active roster players with id and name exactly as stored.
SELECT player_id, full_name
FROM roster
WHERE is_active
