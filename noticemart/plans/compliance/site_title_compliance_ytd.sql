-- The year's long clips by notice month, site and title, at every month end.
-- uses: year_to_date_clips
SELECT company_id, ym, data_ym, site_id, title, channel, count(*) AS reported, count(*) FILTER (is_removed) AS removed
FROM year_to_date_clips WHERE clip_duration > 600 GROUP BY ALL
