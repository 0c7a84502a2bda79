-- Snapshot texts equal to a warehouse name only after trimming blanks and lower-casing.
WITH names AS (
    SELECT DISTINCT name FROM neighbourhood WHERE name IS NOT NULL
), texts AS (
    SELECT neighbourhood AS variant, count(*) AS rows FROM listings
    WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
)
SELECT t.variant, min(n.name) AS canonical, CAST(min(t.rows) AS BIGINT) AS rows
FROM texts t
JOIN names n ON lower(trim(t.variant)) = lower(trim(n.name))
WHERE t.variant NOT IN (SELECT name FROM names)
GROUP BY t.variant
