-- The last delivery for every match and day, and every claim.
-- uses: stream_view_ingest
SELECT * FROM stream_view_ingest UNION ALL BY NAME SELECT * FROM daily_views WHERE match_id IS NULL
