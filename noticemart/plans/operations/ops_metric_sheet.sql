-- The formatted metrics of the 31 days before the 6th of each month.
-- uses: ops_daily_volumes, low_compliance_sites_daily, rolling_counts
WITH fractions AS (
    SELECT report_day, metric, amount AS above, 1 AS below, false AS is_percent
    FROM ops_daily_volumes UNPIVOT (amount FOR metric IN (COLUMNS(* EXCLUDE (report_day))))
    UNION ALL SELECT report_day, 'low_sites', low_sites, 1, false FROM low_compliance_sites_daily
    UNION ALL SELECT report_day, 'low_percent', 10000 * low_sites, site_count, true FROM low_compliance_sites_daily
    UNION ALL SELECT report_day, channel || '_compliance', 10000 * removed, units, true FROM rolling_counts
    UNION ALL SELECT report_day, channel || '_minutes', total_seconds, 60 * averaged, false FROM rolling_counts
), rounded AS (
    SELECT *, (sign(above) * ((2 * abs(above) + below) // nullif(2 * below, 0)))::BIGINT AS n FROM fractions
), cells AS (
    SELECT run_at::DATE AS run_date, metric, printf('d%02d', 32 - (run_at::DATE - report_day)) AS heading,
           coalesce(if(is_percent, printf('%d.%02d%%', n // 100, n % 100), format('{:,}', n)), '-') AS cell
    FROM generate_series(DATE '2015-04-06', DATE '2016-06-06', INTERVAL 1 MONTH) AS runs(run_at)
    JOIN rounded ON run_at::DATE - report_day BETWEEN 1 AND 31
)
SELECT * FROM cells PIVOT (max(cell) FOR heading IN (
    d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16,
    d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31))
