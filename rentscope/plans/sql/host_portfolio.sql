-- Distinct listings and neighbourhood texts per salted host key (salt k7salt).
SELECT substr(sha256('k7salt_' || CAST(host_id AS VARCHAR)), 1, 12) AS host_key,
       count(DISTINCT listing_id) AS listings,
       count(DISTINCT neighbourhood) AS neighbourhoods
FROM listings
WHERE host_id IS NOT NULL
GROUP BY 1
