-- The ten hosts with most distinct torrents per month.
-- uses: torrent_leagues
SELECT * EXCLUDE (months) FROM torrent_leagues WHERE months = 1
