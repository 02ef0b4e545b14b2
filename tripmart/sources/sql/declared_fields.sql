-- The keys that a record is expected to have.
SELECT column_name AS field_name FROM (DESCRIBE trip_feed)
WHERE column_name NOT IN ('record_id', 'published_at')
