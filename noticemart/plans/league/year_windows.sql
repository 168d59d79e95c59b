-- The twelve months that make up each trailing year.
SELECT strftime(last_month, '%Y-%m') AS year_end, strftime(last_month - to_months(back::INT), '%Y-%m') AS ym
FROM generate_series(DATE '2016-02-01', DATE '2016-05-01', INTERVAL 1 MONTH) AS ends(last_month),
range(12) AS steps(back)
