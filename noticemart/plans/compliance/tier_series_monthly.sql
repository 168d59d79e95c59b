-- The top-tier sheet's television titles, added up per series.
-- uses: tier_titles_monthly
SELECT company_id, ym, regexp_split_to_array(title, '[ :,-]+(season|episode) [0-9]')[1] AS series, tier,
       count(DISTINCT title) AS titles, sum(reported)::BIGINT AS reported, sum(removed)::BIGINT AS removed
FROM tier_titles_monthly WHERE meta_type = 'tv' GROUP BY ALL
