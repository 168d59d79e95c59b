-- Weekly and monthly volumes, and the monthly ratio to removals, against the periods before.
-- uses: named_sites
WITH noticed AS (
    SELECT company_id, channel, first_send_notice_date - INTERVAL 8 HOUR AS local_time, takeoff_time
    FROM matched_videos m JOIN named_sites s ON s.id = m.site_id WHERE hide_flag = 2
), periods AS (
    SELECT 'weekly_volume' AS check_name, starts, starts + INTERVAL 7 DAY AS ends, starts - INTERVAL 14 DAY AS since,
           2 AS n, 5 AS lowest
    FROM generate_series(DATE '2015-03-16', DATE '2016-05-30', INTERVAL 7 DAY) AS weeks(starts)
    UNION ALL
    SELECT unnest(['monthly_volume', 'monthly_ratio']), starts, starts + INTERVAL 1 MONTH, starts - INTERVAL 3 MONTH, 3,
           40
    FROM generate_series(DATE '2015-06-01', DATE '2016-05-01', INTERVAL 1 MONTH) AS months(starts)
), expected AS (
    SELECT company_id, unnest(['ugc', 'hybrid', 'cyberlocker']) AS channel, periods.*
    FROM (SELECT DISTINCT company_id FROM titles), periods
), counted AS (
    SELECT e.*, count(*) FILTER (local_time >= starts) AS matches,
           count(*) FILTER (local_time < starts) AS matches_before,
           count(takeoff_time) FILTER (local_time >= starts) AS removed,
           count(takeoff_time) FILTER (local_time < starts) AS removed_before
    FROM expected e
    LEFT JOIN noticed m ON m.company_id = e.company_id AND m.channel = e.channel AND local_time >= since
        AND local_time < ends
    GROUP BY ALL
), divided AS (
    SELECT *, if(check_name = 'monthly_ratio', nullif(removed, 0), 1) AS divisor,
           if(check_name = 'monthly_ratio', nullif(removed_before, 0), n) AS divisor_before
    FROM counted
)
SELECT company_id, channel, check_name, starts::DATE AS period_start, matches / divisor AS observed,
       matches_before / divisor_before AS baseline,
       coalesce((200 * matches * divisor_before + divisor * matches_before) // nullif(2 * divisor * matches_before, 0),
           0)
           AS level_percent,
       level_percent >= lowest AS passed
FROM divided
