-- The ten hosts with most distinct torrents over twelve months.
-- uses: torrent_leagues
SELECT * EXCLUDE (months) FROM torrent_leagues WHERE months = 12
