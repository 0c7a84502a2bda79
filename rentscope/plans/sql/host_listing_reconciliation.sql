-- Per host key (salt k7salt): reported listings, listings in the warehouse, and the gap.
WITH counted AS (
    SELECT host_id, count(*) AS warehouse_listings
    FROM listing
    WHERE host_id IS NOT NULL
    GROUP BY host_id
)
SELECT substr(sha256('k7salt_' || CAST(coalesce(h.host_id, c.host_id) AS VARCHAR)), 1, 12) AS host_key,
       h.host_listings_count AS reported_listings,
       CAST(coalesce(c.warehouse_listings, 0) AS BIGINT) AS warehouse_listings,
       CAST(coalesce(c.warehouse_listings, 0) - h.host_listings_count AS BIGINT) AS difference
FROM host h
FULL OUTER JOIN counted c ON h.host_id = c.host_id
