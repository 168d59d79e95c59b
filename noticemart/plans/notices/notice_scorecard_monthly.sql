-- The monthly scorecard of the listed sites.
-- uses: sent_items, daily_mails, closed_months
WITH expected AS (
    SELECT company_id, s.id AS site_id, ym
    FROM (SELECT DISTINCT company_id FROM titles), sites s, closed_months WHERE listed_from IS NOT NULL
), speed AS (
    SELECT company_id, site_id, strftime(first_send_notice_date - INTERVAL 8 HOUR, '%Y-%m') AS ym,
           count(*) AS first_noticed,
           avg(coalesce(epoch(first_send_notice_date - created_at), 0) / 3600) AS hours_to_notice,
           avg(epoch(takeoff_time - first_send_notice_date) / 3600) AS hours_to_removal
    FROM matched_videos GROUP BY ALL
), mails AS (
    SELECT company_id, site_id, strftime(report_day, '%Y-%m') AS ym, sum(COLUMNS('_mails'))::BIGINT
    FROM daily_mails GROUP BY company_id, site_id, ym
), outcomes AS (
    SELECT company_id, site_id, strftime(report_day, '%Y-%m') AS ym,
           count(DISTINCT match_id) FILTER (takeoff_time IS NOT NULL) AS removed,
           count(DISTINCT match_id) FILTER (takeoff_time IS NULL) AS not_removed
    FROM sent_items GROUP BY ALL
)
SELECT company_id, site_id, ym, coalesce(COLUMNS('first_noticed|hours_to|_mails|removed'), 0),
       coalesce(100 * o.removed / nullif(o.not_removed, 0), 0) AS removed_vs_active
FROM expected
LEFT JOIN speed USING (company_id, site_id, ym)
LEFT JOIN mails USING (company_id, site_id, ym)
LEFT JOIN outcomes o USING (company_id, site_id, ym)
