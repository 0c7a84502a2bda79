-- Row counts of the listing and fact tables.
SELECT 'listing' AS table_name, count(*) AS row_count FROM listing
UNION ALL SELECT 'calendar_day', count(*) FROM calendar_day
UNION ALL SELECT 'review', count(*) FROM review
