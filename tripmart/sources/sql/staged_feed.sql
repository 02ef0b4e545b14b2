-- Each record of the feed once, typed and with its derived fields.
WITH feed_records AS (SELECT DISTINCT * FROM trip_feed),
typed_records AS $typed(feed_records)
SELECT *, NULL::bigint AS load_no FROM $derived(typed_records)
