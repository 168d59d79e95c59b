-- The facts on each rank page.
WITH found AS (
    SELECT file_path, file_day, lower(trim(regexp_extract_all(body, '(?s)<h1>(.*?)</h1>', 1)[1], ' ')) AS domain,
           regexp_extract(body, '(?s)<strong class="rank">(.*?)</strong>', 1) AS rank_text,
           replace(regexp_extract_all(body, '\{title:"([^:]*):', 1)[1], '''', '') AS country_text,
           regexp_extract(body, '(?s)<span class="host">(.*?)</span>', 1) AS host_text
    FROM inbox_files WHERE file_kind = 'rank_page'
)
SELECT file_path, file_day, domain,
       if(domain LIKE '%.%.%', split_part(domain, '.', 2) || '.' || split_part(domain, '.', 3), domain) AS short_domain,
       coalesce(TRY_CAST(regexp_replace(rank_text, '[^0-9]', '', 'g') AS BIGINT), 0) AS site_rank,
       if(country_text IS NULL, 'unknown', array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(country_text, '\pL+|\PL+')],
           '')) AS top_country,
       trim(host_text, ' ') AS host_country, day(file_day + 1) = 1 AS is_month_end
FROM found
