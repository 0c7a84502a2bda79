-- What becomes of every row of the warehouse tables when they are cleaned.
WITH own_listing AS (
    SELECT * FROM listing
    WHERE neighbourhood_id IN (SELECT neighbourhood_id FROM neighbourhood WHERE name IS NOT NULL)
),
own_day AS (SELECT * FROM calendar_day WHERE listing_id IN (SELECT listing_id FROM own_listing)),
own_review AS (SELECT * FROM review WHERE listing_id IN (SELECT listing_id FROM own_listing)),
days AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM own_day) GROUP BY listing_id, date),
counted AS (
    SELECT 'listing' AS table_name, (SELECT count(*) FROM listing) AS everything,
        (SELECT count(*) FROM own_listing) AS attached,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM own_listing)) AS single, 0 AS conflicting
    UNION ALL
    SELECT 'calendar_day', (SELECT count(*) FROM calendar_day), (SELECT count(*) FROM own_day),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM own_day)), (SELECT coalesce(sum(n), 0) FROM days WHERE n > 1)
    UNION ALL
    SELECT 'review', (SELECT count(*) FROM review), (SELECT count(*) FROM own_review),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM own_review)), 0
)
SELECT table_name, unnest(['unattached', 'copy', 'conflict', 'kept']) AS fate,
    unnest([everything - attached, attached - single, conflicting, single - conflicting]) AS rows
FROM counted
