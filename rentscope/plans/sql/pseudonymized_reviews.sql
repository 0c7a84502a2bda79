-- Reviews without reviewer name; reviewer id replaced by its salted key (salt k7salt).
SELECT review_id, listing_id, date,
       substr(sha256('k7salt_' || CAST(reviewer_id AS VARCHAR)), 1, 12) AS reviewer_key,
       comments
FROM review
