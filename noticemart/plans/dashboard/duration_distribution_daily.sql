-- Daily histograms of clip lengths and matched lengths.
WITH lengths AS (
    SELECT company_id, created_at, 'clip' AS measure, clip_duration AS s FROM matched_videos
    UNION ALL
    SELECT company_id, created_at, 'matched', matched_duration FROM matched_videos
)
SELECT company_id, (created_at - INTERVAL 8 HOUR)::DATE AS report_day, measure,
       count(*) FILTER (s < 30) AS under_30s, count(*) FILTER (s BETWEEN 30 AND 59) AS from_30s_to_1m,
       count(*) FILTER (s BETWEEN 60 AND 119) AS from_1m_to_2m,
       count(*) FILTER (s BETWEEN 120 AND 179) AS from_2m_to_3m,
       count(*) FILTER (s BETWEEN 180 AND 239) AS from_3m_to_4m,
       count(*) FILTER (s BETWEEN 240 AND 299) AS from_4m_to_5m,
       count(*) FILTER (s >= 300) AS over_5m, count(*) FILTER (s IS NULL) AS missing
FROM lengths WHERE created_at IS NOT NULL
GROUP BY ALL
