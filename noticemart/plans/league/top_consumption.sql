-- The five most streamed titles of each month and trailing year, with Other and Total.
-- uses: consumption_events, year_windows
WITH events AS (
    SELECT * FROM consumption_events
    UNION ALL  -- Any delivery for a known title gives its period a league, whatever the site.
    SELECT company_id, strftime(report_at, '%Y-%m'), 'none', 'unknown', 0, 0
    FROM daily_views WHERE hide_flag = 2 AND title_id IN (SELECT id FROM titles)
), periods AS (
    SELECT *, 1 AS months FROM events
    UNION ALL SELECT e.* REPLACE (year_end AS ym), 12 FROM events e JOIN year_windows USING (ym)
), by_title AS (
    SELECT company_id, ym, months, title, sum(if(channel IN ('ugc', 'hybrid'), estimated, 0)) AS streams,
           sum(if(channel IN ('cyberlocker', 'p2p'), estimated, 0)) AS downloads
    FROM periods GROUP BY ALL
), top_five AS (
    SELECT company_id, ym, months, title,
           row_number() OVER (PARTITION BY company_id, ym, months ORDER BY streams DESC, title)::INT AS place
    FROM by_title WHERE streams > 0 AND title <> 'unknown' QUALIFY place <= 5
), placed AS (
    SELECT company_id, ym, months, place, title, streams, downloads
    FROM by_title LEFT JOIN top_five USING (company_id, ym, months, title)
), league AS (
    SELECT * FROM placed WHERE place IS NOT NULL
    UNION ALL
    SELECT company_id, ym, months, 6, 'Other', sum(if(place IS NULL, streams, 0)), sum(if(place IS NULL, downloads, 0))
    FROM placed GROUP BY company_id, ym, months
    UNION ALL
    SELECT company_id, ym, months, 7, 'Total', sum(streams), sum(downloads) FROM placed GROUP BY company_id, ym, months
)
SELECT * REPLACE (streams::DECIMAL(28, 8) AS streams, downloads::DECIMAL(28, 8) AS downloads),
       (streams + downloads)::DECIMAL(28, 8) AS consumption
FROM league
