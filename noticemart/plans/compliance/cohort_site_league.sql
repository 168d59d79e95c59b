-- The ten sites with most copies per cohort, channel and month, with Other and Total.
-- uses: cohort_copies
WITH ranked AS (
    SELECT company_id, ym, cohort, channel,
           row_number() OVER (PARTITION BY company_id, ym, cohort, channel ORDER BY count(*) DESC, site, country)::INT
               AS place,
           site, country, count(*) AS matched, sum(COLUMNS(['removed', 'views', 'size']))::BIGINT
    FROM cohort_copies GROUP BY company_id, ym, cohort, channel, site, country
)
SELECT * FROM ranked WHERE place <= 10
UNION ALL
SELECT company_id, ym, cohort, channel, 11, 'Other', '-',
       sum(if(place > 10, COLUMNS(['matched', 'removed', 'views', 'size']), 0))::BIGINT
FROM ranked GROUP BY company_id, ym, cohort, channel
UNION ALL
SELECT company_id, ym, cohort, channel, 12, 'Total', '-', sum(COLUMNS(['matched', 'removed', 'views', 'size']))::BIGINT
FROM ranked GROUP BY company_id, ym, cohort, channel
