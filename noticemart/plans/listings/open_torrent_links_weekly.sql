-- The numbered weekly work list of links to torrents that nobody has acted on.
-- uses: described_matches
SELECT l.id AS link_id, l.company_id, date_trunc('week', l.created_at)::DATE AS week_start,
       row_number() OVER (PARTITION BY l.company_id, date_trunc('week', l.created_at)
                          ORDER BY lower(meta_title) NULLS FIRST, lower(website_name), link_url NULLS FIRST,
                          l.id) AS line_no,
       meta_title AS title, website_name AS linking_site, link_url
FROM link_urls l JOIN sites s ON s.id = l.site_id
JOIN described_matches m ON m.id = l.match_id AND m.company_id = l.company_id
WHERE l.created_at IS NOT NULL AND hide_flag = 2 AND channel = 'p2p' AND status = 'Active'
