-- Runs of free nights at least as long as the listing's minimum stay.
WITH free AS (
    SELECT listing_id, date FROM calendar_day
    GROUP BY listing_id, date HAVING bool_and(coalesce(available, false))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY date) AS place FROM free),
runs AS (
    SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights
    FROM ranked GROUP BY listing_id, date - CAST(place AS INTEGER)
)
SELECT r.listing_id, r.first_night, r.last_night, r.nights, l.minimum_nights
FROM runs r JOIN listing l ON r.listing_id = l.listing_id AND r.nights >= l.minimum_nights
