-- Per warehouse listing with a known neighbourhood: name, price, stay, rates, reviews.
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
)
SELECT listing_id, neighbourhood, listing_price, minimum_nights,
       CAST(rate30_fp AS DOUBLE) / 1e18 AS availability_30_rate,
       CAST(rate365_fp AS DOUBLE) / 1e18 AS availability_365_rate,
       CASE WHEN price30_fp > 0 OR listing_id IN (SELECT listing_id FROM cal WHERE priced_w > 0)
            THEN CAST(price30_fp AS DOUBLE) / 1e18 END AS avg_calendar_price_30,
       CAST(total_reviews AS BIGINT) AS total_reviews
FROM m
