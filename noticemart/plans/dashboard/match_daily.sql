-- Found and infringing units and their sizes per day, site and title id.
-- uses: hosted_units
WITH sized AS (
    SELECT u.company_id, (u.created_at - INTERVAL 8 HOUR)::DATE AS report_day, u.site_id, u.title_id, u.channel,
           CASE lower(t.priority_type) WHEN 'tier 1' THEN 'tier1' WHEN 'tier 2' THEN 'tier2'
                WHEN 'tier 3' THEN 'tier3' ELSE 'unknown' END AS tier,
           u.hide_flag = 2 AS is_infringing, u.whole OR u.channel = 'cyberlocker' AS is_sized,
           CASE WHEN u.whole THEN u.clip_duration WHEN u.channel = 'cyberlocker' THEN u.file_size / 1048576 END AS size
    FROM hosted_units u JOIN titles t ON t.id = u.title_id AND t.company_id = u.company_id
)
SELECT company_id, report_day, site_id, title_id, channel, tier,
       count(*) AS matched, count(*) FILTER (is_infringing) AS infringing,
       count(*) FILTER (is_sized) AS matched_sized, count(*) FILTER (is_sized AND is_infringing) AS infringing_sized,
       coalesce(sum(size), 0) AS size_sum, coalesce(sum(size) FILTER (is_infringing), 0) AS infringing_size_sum
FROM sized WHERE report_day < DATE '2016-06-06'
GROUP BY ALL
