-- Mails by escalation stage per tenant, site and day.
-- uses: sent_items
WITH mails AS (
    SELECT *, ltrim(unnest(mail_subjects), ' ') AS subject
    FROM (SELECT DISTINCT company_id, site_id, report_day, notice_id, send_at, mail_subjects FROM sent_items)
)
SELECT company_id, site_id, report_day, count(*) FILTER (subject ILIKE 'DMCA%') AS first_mails,
       count(*) FILTER (subject ILIKE '2nd%') AS second_mails, count(*) FILTER (subject ILIKE '3rd%') AS third_mails
FROM mails GROUP BY ALL
