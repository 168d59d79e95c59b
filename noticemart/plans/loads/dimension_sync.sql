-- The site, title and country dimensions.
WITH countries AS (
    SELECT rtrim(lower(country_name), ' ') AS name FROM sites UNION SELECT rtrim(lower(country_name), ' ')
    FROM p2p_sightings
)
SELECT 'site' AS dimension, id::TEXT AS entry, if(display_name <> '', display_name, '-') AS label,
       lower(website_type) AS category,
       regexp_replace(website_domain, '_ugc|_hybrid|_Hybrid|_cyberlocker|_UGC|_Cy|_cy', '', 'g') AS detail
FROM sites
UNION ALL
SELECT 'title', id::TEXT, meta_title,
       if(lower(priority_type) IN ('tier 1', 'tier 2', 'tier 3'), replace(lower(priority_type), ' ', ''), 'unknown'),
       meta_type
FROM titles
UNION ALL
SELECT 'country', name,
       array_to_string([upper(run[1]) || run[2:] FOR run IN regexp_extract_all(name, '\pL+|\PL+')], ''), NULL, NULL
FROM countries WHERE name IS NOT NULL
