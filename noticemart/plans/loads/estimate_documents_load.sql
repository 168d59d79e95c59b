-- Valid estimate documents per day, title, site and channel.
-- uses: inbox_lines
WITH documents AS (
    SELECT TRY_CAST(line AS JSON) AS d FROM inbox_lines WHERE file_kind = 'estimate_documents'
), typed AS (
    SELECT try_strptime(d ->> 'report_at', '%Y-%m-%d')::DATE AS report_day,
           TRY_CAST(d ->> 'match_id' AS BIGINT) AS match_id,
           TRY_CAST(d ->> 'title_id' AS BIGINT) AS title_id, TRY_CAST(d ->> 'site_id' AS BIGINT) AS site_id,
           lower(d ->> 'website_type') AS channel, TRY_CAST(d ->> 'estimated_viewcount' AS DECIMAL(28, 8)) AS estimate
    FROM documents
    WHERE json_type(d -> 'website_type') = 'VARCHAR' AND length(d ->> 'report_at') = 10
      AND regexp_full_match(concat(d ->> 'match_id', d ->> 'title_id', d ->> 'site_id'), '[-0-9]+')
)
SELECT report_day, title_id, site_id, channel, count(*) AS documents, sum(estimate)::DECIMAL(28, 8) AS estimated
FROM typed WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
