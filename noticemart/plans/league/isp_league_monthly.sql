-- The four peer-to-peer panels per month.
-- uses: provider_leagues
SELECT * EXCLUDE (months) FROM provider_leagues WHERE months = 1
