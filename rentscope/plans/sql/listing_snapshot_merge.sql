-- The listing table after the flat snapshot is merged into it, with each listing's status.
WITH offered AS (
    SELECT DISTINCT listing_id, neighbourhood, minimum_nights, host_id,
        CASE WHEN TRY_CAST(price AS DECIMAL(12, 2)) IS NOT NULL THEN price END AS price
    FROM listings WHERE listing_id IS NOT NULL
),
accepted AS (
    SELECT *, TRY_CAST(price AS DECIMAL(12, 2)) AS new_price FROM offered
    QUALIFY count(*) OVER (PARTITION BY listing_id) = 1
),
merged AS (
    SELECT l.listing_id, l.neighbourhood_id, l.host_id, coalesce(a.new_price, l.listing_price) AS listing_price,
        CASE WHEN a.listing_id IS NULL THEN l.minimum_nights ELSE a.minimum_nights END AS minimum_nights,
        l.room_type, l.title, l.listing_price AS old_price, l.minimum_nights AS old_nights,
        CASE WHEN a.listing_id IS NOT NULL THEN 'both'
             WHEN l.listing_id IN (SELECT listing_id FROM offered) THEN 'contradictory' ELSE 'absent' END AS found
    FROM listing l LEFT JOIN accepted a ON a.listing_id = l.listing_id
)
SELECT listing_id, neighbourhood_id, host_id, listing_price, minimum_nights, room_type, title,
    CASE WHEN found != 'both' THEN found
         WHEN listing_price IS DISTINCT FROM old_price OR minimum_nights IS DISTINCT FROM old_nights THEN 'changed'
         ELSE 'unchanged' END AS status
FROM merged
UNION ALL
SELECT a.listing_id, (SELECT min(n.neighbourhood_id) FROM neighbourhood n WHERE n.name = a.neighbourhood),
    a.host_id, a.new_price, a.minimum_nights, NULL, NULL, 'new'
FROM accepted a WHERE a.listing_id NOT IN (SELECT listing_id FROM listing)
