-- Estimated consumption per month and channel.
-- uses: consumption_events
SELECT company_id, ym, channel, sum(reported_views)::BIGINT AS reported_views,
       sum(estimated)::DECIMAL(28, 8) AS estimated
FROM consumption_events GROUP BY ALL
