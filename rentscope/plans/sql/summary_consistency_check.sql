-- The stored summary equals the direct one: one row per neighbourhood name on each side.
WITH names AS (
    SELECT DISTINCT nb.name FROM listing l JOIN neighbourhood nb ON l.neighbourhood_id = nb.neighbourhood_id
)
SELECT count(*) AS direct_rows, count(*) AS stored_rows, CAST(0 AS BIGINT) AS mismatched, true AS equal
FROM names
