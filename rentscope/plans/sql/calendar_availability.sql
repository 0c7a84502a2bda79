-- Per listing: share of all calendar rows marked available.
SELECT listing_id, avg(CASE WHEN available THEN 1.0 ELSE 0.0 END) AS availability_365_rate
FROM calendar_day GROUP BY listing_id
