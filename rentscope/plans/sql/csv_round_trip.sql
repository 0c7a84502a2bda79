-- The listing snapshot after a CSV round trip: NaN and the texts NA, NaN, null become NULL.
SELECT listing_id,
       CASE WHEN neighbourhood IN ('NA', 'NaN', 'null') THEN NULL ELSE neighbourhood END AS neighbourhood,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       minimum_nights, availability_365, number_of_reviews, host_id,
       CASE WHEN host_name IN ('NA', 'NaN', 'null') THEN NULL ELSE host_name END AS host_name
FROM listings
