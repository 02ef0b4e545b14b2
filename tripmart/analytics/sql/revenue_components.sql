SELECT *, amount::double / nullif(sum(amount) OVER (PARTITION BY trip_date), 0) AS amount_share
FROM (
    SELECT trip_date, unnest(['fare', 'tips', 'extras', 'tolls']) AS component,
        unnest([total_fare, total_tips, total_extras, total_tolls]) AS amount
    FROM $daily_kpis
)
