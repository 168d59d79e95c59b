-- Every title's copies per cohort, channel and month, zeros included.
-- uses: cohort_copies, named_titles, closed_months
WITH expected AS (
    SELECT DISTINCT company_id, ym, cohort, channel, own_title AS title
    FROM named_titles, closed_months,
         (VALUES ('infringing', 'ugc'), ('infringing', 'cyberlocker'), ('monitored', 'ugc'), ('monitored',
             'cyberlocker'),
                 ('monitored', 'hybrid')) AS pairs(cohort, channel)
), copies AS (
    SELECT c.*, own_title AS title FROM cohort_copies c
    JOIN named_titles t ON t.id = c.title_id AND t.company_id = c.company_id
)
SELECT company_id, ym, cohort, channel, title, count(title_id) AS matched,
       coalesce(sum(COLUMNS(['removed', 'views', 'size'])), 0)::BIGINT
FROM expected LEFT JOIN copies USING (company_id, ym, cohort, channel, title)
GROUP BY company_id, ym, cohort, channel, title
