-- Each day's headline figures, and the stages that have no row for it.
-- uses: closed_days, ticket_stats_load, system_throughput_daily
-- uses: fleet_capacity_daily, cpu_utilisation_daily, alert_counts_daily
SELECT report_day, ticket_files, matches_found, east_speed, west_speed, machines, cores, mean_busy, alerts, unanswered,
       concat_ws(',', if(ticket_files IS NULL, 'ticket_stats_load', NULL),
                 if(matches_found IS NULL, 'system_throughput_daily', NULL),
                 if(machines IS NULL, 'fleet_capacity_daily', NULL),
                 if(mean_busy IS NULL, 'cpu_utilisation_daily', NULL),
                 if(alerts IS NULL, 'alert_counts_daily', NULL)) AS missing
FROM closed_days
LEFT JOIN (SELECT report_day, count(*) AS ticket_files FROM ticket_stats_load WHERE status = 'ok' GROUP BY ALL)
    USING (report_day)
LEFT JOIN (SELECT report_day, any_value(matches_found) AS matches_found,
                  any_value(speed) FILTER (data_center = 'east') AS east_speed,
                  any_value(speed) FILTER (data_center = 'west') AS west_speed
           FROM system_throughput_daily WHERE account = 'all' GROUP BY ALL) USING (report_day)
LEFT JOIN (SELECT report_day, sum(machines)::BIGINT AS machines, sum(cores)::BIGINT AS cores
           FROM fleet_capacity_daily GROUP BY ALL) USING (report_day)
LEFT JOIN (SELECT report_day, sum(mean_busy * samples) / sum(samples) AS mean_busy
           FROM cpu_utilisation_daily WHERE level = 'host' GROUP BY ALL) USING (report_day)
LEFT JOIN alert_counts_daily USING (report_day)
