-- One row per review id.
SELECT DISTINCT ON (review_id) review_id, listing_id, date, reviewer_id, reviewer_name, comments
FROM review
