-- Hosts without name and address; id replaced by its salted key (salt k7salt).
SELECT substr(sha256('k7salt_' || CAST(host_id AS VARCHAR)), 1, 12) AS host_key,
       host_since, host_listings_count
FROM host
