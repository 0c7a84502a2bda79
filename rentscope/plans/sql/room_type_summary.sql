-- Per neighbourhood name and room type: listings, mean price (half away) and median.
SELECT nb.name AS neighbourhood, l.room_type, count(*) AS num_listings,
       CAST((2 * abs(sum(CAST(l.listing_price * 100 AS HUGEINT))) + count(l.listing_price))
            // (2 * nullif(count(l.listing_price), 0)) * sign(sum(CAST(l.listing_price * 100 AS HUGEINT))) AS DOUBLE) / 100 AS avg_price,
       median(CAST(l.listing_price AS DOUBLE)) AS median_price
FROM listing l JOIN neighbourhood nb ON l.neighbourhood_id = nb.neighbourhood_id
GROUP BY 1, 2
