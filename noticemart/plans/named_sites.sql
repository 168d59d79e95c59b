-- Sites with their channel, their folded own name and the alias they are reported under.
SELECT *, lower(website_type) AS channel,
       rtrim(lower(coalesce(nullif(display_name, ''), website_name)), ' ') AS site,
       coalesce(nullif(map_name, ''), nullif(display_name, ''), nullif(website_name, '')) AS site_alias
FROM sites
