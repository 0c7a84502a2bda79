-- Per-neighbourhood snapshot measures, rounded to one decimal with ties to even.
WITH rows_ AS (
    SELECT listing_id, neighbourhood,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           minimum_nights, availability_365, number_of_reviews
    FROM listings
    WHERE neighbourhood IS NOT NULL
), measures AS (
    SELECT neighbourhood,
           count(listing_id) AS num_listings,
           avg(price) AS avg_price,
           median(price) AS median_price,
           avg(minimum_nights) AS avg_minimum_nights,
           avg(availability_365) AS availability_365_avg,
           coalesce(sum(number_of_reviews), 0) AS total_reviews
    FROM rows_
    GROUP BY neighbourhood
)
SELECT neighbourhood,
       CAST(num_listings AS BIGINT) AS num_listings,
       round_even(avg_price * 10, 0) / 10 AS avg_price,
       round_even(median_price * 10, 0) / 10 AS median_price,
       round_even(avg_minimum_nights * 10, 0) / 10 AS avg_minimum_nights,
       round_even(availability_365_avg * 10, 0) / 10 AS availability_365_avg,
       CAST(total_reviews AS BIGINT) AS total_reviews,
       round_even(CAST(total_reviews AS DOUBLE) / nullif(num_listings, 0) * 10, 0) / 10 AS reviews_per_listing
FROM measures
