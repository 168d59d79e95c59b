-- One row per enforced or monitored copy: a match, or a file on a file host.
-- uses: named_sites
WITH members AS (
    SELECT m.*, channel, if(hide_flag = 2, 'infringing', 'monitored') AS cohort,
           strftime(if(hide_flag = 2, first_send_notice_date, created_at), '%Y-%m') AS ym,
           rtrim(lower(site_alias), ' ') AS site, rtrim(lower(coalesce(country_name, 'unknown')), ' ') AS country
    FROM matched_videos m JOIN named_sites s ON s.id = m.site_id
    WHERE hide_flag = 2 AND channel IN ('ugc', 'cyberlocker')
       OR hide_flag IN (23, 63) AND channel IN ('ugc', 'cyberlocker', 'hybrid')
)
SELECT company_id, ym, cohort, channel, site, country, title_id, (takeoff_time IS NOT NULL)::INT AS removed,
       coalesce(view_count, 0) AS views, coalesce(clip_duration, 0) AS size
FROM members WHERE ym IS NOT NULL AND channel <> 'cyberlocker'
UNION ALL
SELECT company_id, ym, cohort, channel, site, country, title_id, (f.takeoff_time IS NOT NULL)::INT, 0,
       coalesce(file_size, 0)
FROM members JOIN file_items f USING (file_id) WHERE ym IS NOT NULL AND channel = 'cyberlocker'
