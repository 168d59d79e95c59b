-- Every title's notices before the 27th of each month, with Total and the Other outside the top five.
-- uses: enforced_matches, named_sites, named_titles
WITH peers AS (
    SELECT company_id, strftime(first_notice_send_time - INTERVAL 8 HOUR, '%Y-%m') AS ym, title_id, country_code
    FROM p2p_sightings WHERE day(first_notice_send_time - INTERVAL 8 HOUR) <= 26 AND country_code IS NOT NULL
), counted AS (
    SELECT company_id, ym, channel AS segment, title_id, if(channel = 'ugc', coalesce(view_count, 0), 0) AS views
    FROM enforced_matches m
    JOIN named_sites s ON s.id = m.site_id
    LEFT JOIN file_items f ON f.file_id = if(channel = 'cyberlocker', m.file_id, NULL)
    WHERE day(first_send_notice_date - INTERVAL 8 HOUR) <= 26 AND (channel IN ('ugc', 'hybrid') OR f.id IS NOT NULL)
    UNION ALL SELECT company_id, ym, if(country_code = 233, 'p2p_home', 'p2p_abroad'), title_id, 0 FROM peers
    UNION ALL SELECT company_id, ym, 'p2p_all', title_id, 0 FROM peers
), ranked AS (
    SELECT c.company_id, ym, segment, own_title AS title, count(*) AS infringing, sum(views)::BIGINT AS views,
           row_number() OVER (PARTITION BY c.company_id, ym, segment ORDER BY count(*) DESC, own_title) AS place
    FROM counted c JOIN named_titles t ON t.id = c.title_id GROUP BY c.company_id, ym, segment, own_title
)
SELECT * EXCLUDE (place) FROM ranked
UNION ALL
SELECT company_id, ym, segment, 'Other', sum(if(place > 5, infringing, 0))::BIGINT, sum(if(place > 5, views, 0))::BIGINT
FROM ranked GROUP BY company_id, ym, segment
UNION ALL
SELECT company_id, ym, segment, 'Total', sum(infringing)::BIGINT, sum(views)::BIGINT FROM ranked
GROUP BY company_id, ym, segment
