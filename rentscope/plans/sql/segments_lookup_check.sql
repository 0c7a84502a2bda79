-- Segment lookup problems: duplicated names, unused names, neighbourhoods without a row.
WITH seg AS (
    SELECT neighbourhood, count(*) AS rows FROM segments
    WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
), used AS (
    SELECT neighbourhood, count(*) AS rows FROM listings
    WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
)
SELECT neighbourhood, 'duplicate' AS issue, rows FROM seg WHERE rows > 1
UNION ALL
SELECT neighbourhood, 'unmatched', rows FROM seg
WHERE neighbourhood NOT IN (SELECT neighbourhood FROM used)
UNION ALL
SELECT neighbourhood, 'missing', rows FROM used
WHERE neighbourhood NOT IN (SELECT neighbourhood FROM seg)
