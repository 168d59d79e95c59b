-- The four peer-to-peer panels over twelve months.
-- uses: provider_leagues
SELECT * EXCLUDE (months) FROM provider_leagues WHERE months = 12
