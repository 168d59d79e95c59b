-- The listing of infringing file addresses.
-- uses: linked_matches
SELECT DISTINCT m.id AS match_id, link_url, coalesce(f.clip_url, 'None') AS hosting_url, company_id, m.site_id,
       created_at::DATE AS report_day, meta_title AS title, clip_title, clip_size / 1048576 AS size_mib, status
FROM linked_matches m JOIN file_items f USING (file_id)
WHERE channel = 'cyberlocker' AND hide_flag = 2 AND is_poster_whitelist_filtered = 'false'
