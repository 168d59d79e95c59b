-- The newest rank snapshot on every past day.
-- uses: newest_ranks, closed_days
SELECT site_id, report_day, create_date AS snapshot_date, coalesce(site_rank, 0) AS site_rank,
       if(top_country <> '', top_country, 'unknown') AS top_country
FROM newest_ranks, closed_days
WHERE report_day <= DATE '2016-05-24' AND site_id IN (SELECT site_id FROM matched_videos)
