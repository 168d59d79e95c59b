-- The site league's takedowns with claims added, substituted and capped.
-- uses: site_league_monthly, noticed_cube
WITH claimed AS (
    SELECT company_id, strftime(report_day, '%Y-%m') AS ym, sum(cms_count)::BIGINT AS cms_count
    FROM noticed_cube WHERE site_id = 1 GROUP BY ALL
), checked AS (
    SELECT *, coalesce(channel = 'ugc' AND (site_id = 1 OR place = 12), false) AS applies,
           if(applies, coalesce(cms_count, 0), 0) AS claims,
           applies AND takedowns + claims > infringing AS substituted,
           if(substituted, round(0.97 * infringing)::BIGINT, takedowns + claims) AS proposed
    FROM site_league_monthly LEFT JOIN claimed USING (company_id, ym)
)
SELECT company_id, ym, channel, place, site, infringing, takedowns AS raw_takedowns, claims,
       least(proposed, infringing) AS takedowns, substituted, proposed > infringing AS capped
FROM checked
