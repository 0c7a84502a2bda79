-- Listing counts per neighbourhood name in the snapshot and in the warehouse.
WITH snap AS (
    SELECT neighbourhood, count(*) AS n FROM listings
    WHERE listing_id IS NOT NULL AND neighbourhood IS NOT NULL GROUP BY neighbourhood
), ware AS (
    SELECT nb.name AS neighbourhood, count(l.listing_id) AS n
    FROM neighbourhood nb LEFT JOIN listing l ON l.neighbourhood_id = nb.neighbourhood_id
    WHERE nb.name IS NOT NULL GROUP BY nb.name
)
SELECT coalesce(s.neighbourhood, w.neighbourhood) AS neighbourhood,
       CAST(coalesce(s.n, 0) AS BIGINT) AS snapshot_listings,
       CAST(coalesce(w.n, 0) AS BIGINT) AS warehouse_listings,
       CAST(coalesce(s.n, 0) - coalesce(w.n, 0) AS BIGINT) AS difference
FROM snap s FULL OUTER JOIN ware w ON s.neighbourhood = w.neighbourhood
