-- Listings without host name; host id replaced by its salted key (salt k7salt).
SELECT listing_id, neighbourhood, price, minimum_nights, availability_365, number_of_reviews,
       substr(sha256('k7salt_' || CAST(host_id AS VARCHAR)), 1, 12) AS host_key
FROM listings
