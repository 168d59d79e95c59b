-- One row per traffic-rank entry of a site, with its position in the site's list.
SELECT site_id, position, entry.create_date, entry.site_rank, entry.top_country
FROM (SELECT id AS site_id, unnest(ranks) AS entry, generate_subscripts(ranks, 1) AS position FROM sites)
