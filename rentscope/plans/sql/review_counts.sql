-- Review rows per listing, copies included.
SELECT listing_id, count(*) AS total_reviews FROM review GROUP BY listing_id
