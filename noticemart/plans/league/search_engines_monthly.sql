-- Distinct infringing addresses and estimated delistings per search engine and month.
-- uses: search_results
WITH counted AS (
    SELECT company_id, strftime(notice_day, '%Y-%m') AS ym, site_id, count(*) AS hits,
           count(takeoff_time) AS removed_hits,
           count(DISTINCT (address, title)) FILTER (address IS NOT NULL AND title IS NOT NULL) AS infringing
    FROM search_results GROUP BY ALL
)
SELECT *, (2 * removed_hits * infringing + hits) // (2 * hits) AS takedowns FROM counted
