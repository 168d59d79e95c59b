-- Clips reported, removed by month end and views gained, per site.
-- uses: tracked_clips
SELECT company_id, ym, site_id, long_clip, channel, site_alias AS site, country_name AS host_country,
       count(*) AS reported, count(*) FILTER (is_removed) AS removed,
       count(*) FILTER (is_removed AND count_send_notice = 1) AS removed_one_notice,
       count(*) FILTER (is_removed AND count_send_notice > 1) AS removed_many_notices, sum(gained)::BIGINT AS views
FROM tracked_clips GROUP BY ALL
