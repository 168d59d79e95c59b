-- The five most infringed titles per segment, for single months (months = 1) and trailing years (months = 12).
-- uses: noticed_cube, p2p_cube, year_windows
WITH days AS (
    SELECT company_id, report_day, channel AS segment, title, infringing + cms_count AS infringing,
           estimated + reported_views + cms_views AS estimated
    FROM noticed_cube WHERE channel <> 'cyberlocker'
    UNION ALL
    SELECT company_id, report_day, channel, title, infringing,
           if(report_day < DATE '2015-11-01', 5 * reported_views, estimated)
    FROM noticed_cube WHERE channel = 'cyberlocker'
    UNION ALL SELECT company_id, report_day, 'p2p_all', title, ips, ips * 0.8 FROM p2p_cube
    UNION ALL SELECT company_id, report_day, 'p2p_abroad', title, ips, ips * 0.8 FROM p2p_cube
    WHERE NOT is_cas AND NOT is_home
    UNION ALL SELECT company_id, report_day, 'p2p_home', title, ips, ips * 0.8 FROM p2p_cube
    WHERE NOT is_cas AND is_home
    UNION ALL SELECT company_id, report_day, 'p2p_cas', title, ips, ips * 0.8 FROM p2p_cube WHERE is_cas AND is_home
), periods AS (
    SELECT *, strftime(report_day, '%Y-%m') AS ym, 1 AS months FROM days
    UNION ALL SELECT days.*, year_end, 12 FROM days JOIN year_windows ON ym = strftime(report_day, '%Y-%m')
), ranked AS (
    SELECT months, company_id, ym, segment,
           if(title IN ('unknown', 'other', 'total'), 6, row_number() OVER (
               PARTITION BY months, company_id, ym, segment, title IN ('unknown', 'other', 'total')
               ORDER BY sum(infringing) DESC, title))::INT AS place,
           title, sum(infringing) AS infringing, sum(estimated) AS estimated
    FROM periods GROUP BY months, company_id, ym, segment, title
), league AS (
    SELECT * FROM ranked WHERE place <= 5
    UNION ALL
    SELECT months, company_id, ym, segment, 6, 'Other', sum(if(place > 5, infringing, 0)),
           sum(if(place > 5, estimated, 0))
    FROM ranked GROUP BY months, company_id, ym, segment
    UNION ALL
    SELECT months, company_id, ym, segment, 7, 'Total', sum(infringing), sum(estimated)
    FROM ranked GROUP BY months, company_id, ym, segment
)
SELECT * REPLACE (infringing::BIGINT AS infringing, estimated::DECIMAL(28, 8) AS estimated) FROM league
