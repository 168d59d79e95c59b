-- The days that have closed.
SELECT midnight::DATE AS report_day
FROM generate_series(DATE '2015-03-01', DATE '2016-06-05', INTERVAL 1 DAY) AS days(midnight)
