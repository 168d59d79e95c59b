-- The ten hosts with most distinct torrents, for single months (months = 1) and trailing years (months = 12).
-- uses: enforced_matches, year_windows
WITH offers AS (
    SELECT company_id, ym, lower(key_id) AS torrent, takeoff_time, removal_minutes,
           regexp_replace(lower(array_to_string(string_split(url, '/')[1:3], '/')), '^https?://', '') AS host
    FROM (SELECT *, unnest(torrent_urls) AS url FROM enforced_matches) WHERE url IS NOT NULL
), periods AS (
    SELECT *, 1 AS months FROM offers
    UNION ALL SELECT offers.* REPLACE (year_end AS ym), 12 FROM offers JOIN year_windows USING (ym)
), top_ten AS (
    SELECT months, company_id, ym,
           row_number() OVER (PARTITION BY months, company_id, ym ORDER BY count(DISTINCT torrent) DESC, host)::INT
               AS place,
           host, count(DISTINCT torrent) AS hashes, count(takeoff_time) AS takedowns,
           coalesce(sum(removal_minutes), 0)::BIGINT AS takedown_minutes
    FROM periods GROUP BY months, company_id, ym, host QUALIFY place <= 10
)
SELECT * FROM top_ten
UNION ALL
SELECT months, company_id, ym, 11, 'Other', count(DISTINCT torrent), 0, 0
FROM periods ANTI JOIN top_ten USING (months, company_id, ym, host) GROUP BY months, company_id, ym
UNION ALL
SELECT months, company_id, ym, 12, 'Total', count(DISTINCT torrent), 0, 0 FROM periods GROUP BY months, company_id, ym
