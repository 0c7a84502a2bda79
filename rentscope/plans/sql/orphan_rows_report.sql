-- Rows the summary's joins drop, per table and reason.
SELECT 'listing' AS table_name, 'null_neighbourhood_id' AS reason, count(*) AS row_count
FROM listing WHERE neighbourhood_id IS NULL
UNION ALL
SELECT 'listing', 'unknown_neighbourhood_id', count(*) FROM listing
WHERE neighbourhood_id IS NOT NULL
  AND neighbourhood_id NOT IN (SELECT neighbourhood_id FROM neighbourhood)
UNION ALL
SELECT 'calendar_day', 'unknown_listing', count(*) FROM calendar_day
WHERE listing_id NOT IN (SELECT listing_id FROM listing)
UNION ALL
SELECT 'review', 'unknown_listing', count(*) FROM review
WHERE listing_id NOT IN (SELECT listing_id FROM listing)
