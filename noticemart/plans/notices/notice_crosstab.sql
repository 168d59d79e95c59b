-- The daily log as site-by-day sheets with masked days and a total row.
-- uses: notice_daily, named_sites
WITH counts AS (
    SELECT n.*, s.site, s.listed_from
    FROM notice_daily UNPIVOT (amount FOR metric IN (
        first_noticed, removed, not_removed, first_mails, second_mails, third_mails, total_mails)) n
    JOIN named_sites s ON s.id = n.site_id
), cells AS (
    SELECT company_id, report_day, metric, site, false AS is_total,
           if(report_day < min(listed_from), '/', sum(amount)::TEXT) AS cell
    FROM counts GROUP BY company_id, report_day, metric, site
    UNION ALL
    SELECT company_id, report_day, metric, 'total', true, sum(amount)::TEXT FROM counts
    GROUP BY company_id, report_day, metric
), labelled AS (
    SELECT company_id, strftime(report_day, '%Y-%m') AS ym, metric, site, is_total,
           strftime(report_day, 'd%d') AS heading, cell
    FROM cells
)
SELECT * FROM labelled PIVOT (max(cell) FOR heading IN (
    d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16,
    d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31))
