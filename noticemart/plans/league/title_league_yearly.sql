-- The five most infringed titles per segment over twelve months.
-- uses: title_leagues
SELECT * EXCLUDE (months) FROM title_leagues WHERE months = 12
