-- Per listing: calendar span, distinct dates and days missing inside the span.
SELECT listing_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days,
       CAST(max(date) - min(date) + 1 AS BIGINT) AS span_days,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM calendar_day GROUP BY listing_id
