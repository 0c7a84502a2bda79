-- Listing snapshot rows with exact repeats removed.
SELECT DISTINCT listing_id, neighbourhood, price, minimum_nights, availability_365,
       number_of_reviews, host_id, host_name
FROM listings
