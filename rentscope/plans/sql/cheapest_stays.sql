-- Weeks that can be booked, by neighbourhood name and arrival date.
WITH nights AS (
    SELECT listing_id, date, max(price) AS price FROM calendar_day
    GROUP BY listing_id, date HAVING bool_and(coalesce(available, false)) AND max(price) IS NOT NULL
),
stays AS (
    SELECT a.listing_id, a.date AS arrival, sum(b.price) AS total_price
    FROM nights a JOIN nights b ON b.listing_id = a.listing_id AND b.date BETWEEN a.date AND a.date + 6
    GROUP BY a.listing_id, a.date HAVING count(*) = 7
)
SELECT n.name AS neighbourhood, s.arrival, count(*) AS offers,
    CAST(min(s.total_price) AS DECIMAL(22, 2)) AS total_price,
    first(s.listing_id ORDER BY s.total_price, s.listing_id) AS listing_id
FROM stays s JOIN listing l ON l.listing_id = s.listing_id AND l.minimum_nights <= 7
JOIN neighbourhood n ON n.neighbourhood_id = l.neighbourhood_id
GROUP BY n.name, s.arrival
