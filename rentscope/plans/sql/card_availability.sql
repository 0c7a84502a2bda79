-- Dashboard card: availability rates per neighbourhood.
WITH anchor AS (
    SELECT max(date) AS d FROM calendar_day
), cal AS (
    SELECT listing_id,
           count(*) AS rows_all,
           count(*) FILTER (WHERE available) AS available_all,
           count(*) FILTER (WHERE date >= (SELECT d FROM anchor) - INTERVAL 30 DAY) AS rows_w,
           count(*) FILTER (WHERE available AND date >= (SELECT d FROM anchor) - INTERVAL 30 DAY) AS available_w,
           sum(CAST(price * 100 AS HUGEINT)) FILTER (WHERE date >= (SELECT d FROM anchor) - INTERVAL 30 DAY) AS cents_w,
           count(price) FILTER (WHERE date >= (SELECT d FROM anchor) - INTERVAL 30 DAY) AS priced_w
    FROM calendar_day GROUP BY listing_id
), rev AS (
    SELECT listing_id, count(*) AS total_reviews FROM review GROUP BY listing_id
), m AS (
    -- per-listing exact ratios as fixed point with 18 decimals, rounded half up
    SELECT nb.name AS neighbourhood, l.listing_id, l.listing_price, l.minimum_nights,
           coalesce(rev.total_reviews, 0) AS total_reviews,
           coalesce(CASE WHEN cal.rows_w > 0
                THEN (CAST(cal.available_w AS HUGEINT) * 2000000000000000000 + cal.rows_w) // (2 * cal.rows_w) END, 0) AS rate30_fp,
           coalesce(CASE WHEN cal.rows_all > 0
                THEN (CAST(cal.available_all AS HUGEINT) * 2000000000000000000 + cal.rows_all) // (2 * cal.rows_all) END, 0) AS rate365_fp,
           coalesce(CASE WHEN cal.priced_w > 0
                THEN (cal.cents_w * 20000000000000000 + cal.priced_w) // (2 * cal.priced_w) END, 0) AS price30_fp
    FROM listing l
    JOIN neighbourhood nb ON l.neighbourhood_id = nb.neighbourhood_id
    LEFT JOIN cal ON l.listing_id = cal.listing_id
    LEFT JOIN rev ON l.listing_id = rev.listing_id
), g AS (
    SELECT neighbourhood,
           count(listing_id) AS n,
           sum(CAST(listing_price * 100 AS HUGEINT)) AS cents,
           count(listing_price) AS priced,
           median(CAST(listing_price AS DOUBLE)) AS median_price,
           sum(minimum_nights) AS nights,
           count(minimum_nights) AS nights_n,
           coalesce(sum(total_reviews), 0) AS total_reviews,
           sum(rate30_fp) AS rate30_sum,
           sum(rate365_fp) AS rate365_sum,
           sum(price30_fp) AS price30_sum
    FROM m GROUP BY neighbourhood
), r AS (
    -- means at 18 decimals (half up), then rounded half up to 4 or 2 places
    SELECT *,
           (2 * rate30_sum + n) // (2 * n) AS rate30_mean,
           (2 * rate365_sum + n) // (2 * n) AS rate365_mean,
           (2 * price30_sum + n) // (2 * n) AS price30_mean
    FROM g
)
SELECT neighbourhood, availability_30_rate, availability_365_rate
FROM (
SELECT neighbourhood,
       CAST(n AS BIGINT) AS num_listings,
       CAST((2 * abs(cents) + priced) // (2 * priced) * sign(cents) AS DOUBLE) / 100 AS avg_price,
       median_price,
       CAST((2 * CAST(nights AS HUGEINT) * 100 + nights_n) // (2 * nights_n) AS DOUBLE) / 100 AS avg_minimum_nights,
       CAST(total_reviews AS BIGINT) AS total_reviews,
       CAST((2 * CAST(total_reviews AS HUGEINT) * 100 + n) // (2 * n) AS DOUBLE) / 100 AS reviews_per_listing,
       CAST((2 * rate30_mean + 100000000000000) // 200000000000000 AS DOUBLE) / 10000 AS availability_30_rate,
       CAST((2 * rate365_mean + 100000000000000) // 200000000000000 AS DOUBLE) / 10000 AS availability_365_rate
FROM r
) s
ORDER BY availability_30_rate DESC NULLS LAST, neighbourhood ASC NULLS LAST
