-- Each tenant's monthly clips and views on video sites, and its views of all time.
-- uses: video_site_clips, closed_months
WITH expected AS (SELECT DISTINCT company_id, ym FROM titles, closed_months)
SELECT e.company_id, e.ym, count(*) FILTER (c.ym = e.ym AND is_reported) AS reported,
       count(*) FILTER (c.ym = e.ym AND is_removed) AS removed,
       coalesce(sum(view_count) FILTER (c.ym = e.ym), 0)::BIGINT AS views,
       (1000000 + coalesce(sum(view_count), 0))::BIGINT AS total_views
FROM expected e LEFT JOIN video_site_clips c ON c.company_id = e.company_id AND c.ym <= e.ym
GROUP BY e.company_id, e.ym
