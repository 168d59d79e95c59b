-- The year so far of each active title, at every month end.
-- uses: year_to_date_clips
SELECT company_id, ym, channel, title, count(*) AS reported, count(*) FILTER (is_removed) AS removed,
       100 * count(*) FILTER (is_removed) / count(*) AS compliance_percent
FROM year_to_date_clips WHERE is_active GROUP BY ALL
