-- The five most infringed titles per segment and month.
-- uses: title_leagues
SELECT * EXCLUDE (months) FROM title_leagues WHERE months = 1
