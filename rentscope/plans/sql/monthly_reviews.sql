-- Reviews per neighbourhood name and month.
SELECT nb.name AS neighbourhood, CAST(date_trunc('month', r.date) AS DATE) AS month, count(*) AS reviews
FROM review r
JOIN listing l ON r.listing_id = l.listing_id
JOIN neighbourhood nb ON l.neighbourhood_id = nb.neighbourhood_id
GROUP BY 1, 2
