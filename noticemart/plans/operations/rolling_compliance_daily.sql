-- The seven-day compliance rate and mean time to removal per hosting channel.
-- uses: rolling_counts
SELECT report_day, channel, units, removed / nullif(units, 0) AS removed_share,
       total_seconds / nullif(averaged, 0) AS mean_seconds
FROM rolling_counts
