-- The months that have closed.
SELECT first_day, strftime(first_day, '%Y-%m') AS ym
FROM generate_series(DATE '2015-03-01', DATE '2016-05-01', INTERVAL 1 MONTH) AS months(first_day)
