-- Matches of the titles on the daily list, once per distinct linking page.
-- uses: described_matches
SELECT DISTINCT m.*, coalesce(l.link_url, 'None') AS link_url
FROM described_matches m LEFT JOIN link_urls l ON l.match_id = m.id AND l.company_id = m.company_id
WHERE list_contains(tracking_lists, 'daily')
