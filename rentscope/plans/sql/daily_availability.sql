-- Per date: listings with a row, rows, available rows and the available share.
SELECT date, count(DISTINCT listing_id) AS listings, count(*) AS rows,
       count(*) FILTER (WHERE available) AS available_rows,
       count(*) FILTER (WHERE available) / count(*) AS availability_rate
FROM calendar_day GROUP BY date
