-- The newest month of each year-to-date snapshot against the three before it.
-- uses: streamed_clips, closed_months
WITH expected AS (
    SELECT company_id, channel, measure, ym, strftime(first_day - INTERVAL 3 MONTH, '%Y-%m') AS since
    FROM (SELECT DISTINCT company_id FROM titles), (VALUES ('ugc'), ('hybrid')) AS channels(channel),
         (VALUES ('reported'), ('removed')) AS measures(measure), closed_months
    WHERE ym >= '2015-06'
), clips AS (
    SELECT e.*, c.ym AS data_ym,
           measure = 'reported'
               OR strftime(takeoff_time - INTERVAL 7 HOUR, '%Y-%m') <= if(c.ym[1:4] = e.ym[1:4], e.ym,
                   c.ym[1:4] || '-12') AS counts
    FROM expected e
    LEFT JOIN streamed_clips c
        ON c.company_id = e.company_id AND c.channel = e.channel AND c.ym BETWEEN since AND e.ym AND clip_duration > 600
)
SELECT company_id, channel, measure, ym, count(*) FILTER (counts AND data_ym = ym) AS observed,
       count(*) FILTER (counts AND data_ym < ym) AS baseline,
       if(baseline = 0, 0, (600 * observed + baseline) // (2 * baseline)) AS level_percent,
       level_percent >= 40 AS passed
FROM clips GROUP BY company_id, channel, measure, ym
