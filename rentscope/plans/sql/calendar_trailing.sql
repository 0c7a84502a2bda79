-- Per listing: mean price and availability over the trailing 31-date window.
WITH w AS (
    SELECT * FROM calendar_day
    WHERE date >= (SELECT max(date) - INTERVAL 30 DAY FROM calendar_day)
)
SELECT listing_id,
       avg(CAST(price AS DOUBLE)) AS avg_calendar_price_30,
       avg(CASE WHEN available THEN 1.0 ELSE 0.0 END) AS availability_30_rate
FROM w GROUP BY listing_id
