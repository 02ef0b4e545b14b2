-- The stored trips with their derived fields. They come from no load.
SELECT *, NULL::bigint AS load_no FROM $derived(trips)
