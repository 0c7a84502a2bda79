-- Listing-days held by several rows and whether availability disagrees (NULL distinct).
SELECT listing_id, date, count(*) AS rows,
       count(DISTINCT coalesce(CAST(available AS INTEGER), 2)) > 1 AS conflicting
FROM calendar_day GROUP BY listing_id, date HAVING count(*) > 1
