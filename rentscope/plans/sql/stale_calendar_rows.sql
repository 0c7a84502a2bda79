-- Listings with calendar rows older than a year before the latest date.
SELECT listing_id, count(*) AS stale_rows, min(date) AS oldest_date
FROM calendar_day
WHERE date < (SELECT max(date) - INTERVAL 365 DAY FROM calendar_day)
GROUP BY listing_id
