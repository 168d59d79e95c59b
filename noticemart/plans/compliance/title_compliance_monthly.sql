-- Clips reported, removed by month end and views gained, per title.
-- uses: tracked_clips
SELECT company_id, ym, coalesce(lower(c.content_type), 'unknown') AS content_type,
       if(lower(c.content_type) IN ('movie', 'tv'), c.title, own_title) AS title, long_clip,
       max(lower(priority_type)) AS tier, count(*) AS reported, count(*) FILTER (is_removed) AS removed,
       sum(gained)::BIGINT AS views
FROM tracked_clips c GROUP BY ALL
