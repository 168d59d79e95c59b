-- Distinct addresses noticed per search engine before the 27th of each month.
-- uses: search_results
WITH engines AS (
    SELECT company_id, strftime(notice_day, '%Y-%m') AS ym, site_id::TEXT AS engine,
           count(DISTINCT (address, title)) AS infringing
    FROM search_results WHERE day(notice_day) <= 26 AND address IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM engines
UNION ALL
SELECT company_id, ym, 'all', sum(infringing)::BIGINT FROM engines GROUP BY ALL
