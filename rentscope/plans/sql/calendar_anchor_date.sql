-- Latest calendar date and the first date of the 31-date trailing window.
SELECT max(date) AS latest_date, CAST(max(date) - INTERVAL 30 DAY AS DATE) AS window_start
FROM calendar_day
