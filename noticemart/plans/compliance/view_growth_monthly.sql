-- Views gained per match and month.
WITH peaks AS (
    SELECT company_id, match_id, strftime(created_at, '%Y-%m') AS ym, max(view_count) AS peak
    FROM view_history WHERE created_at IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL
)
SELECT p.*, coalesce(max(e.peak), 0) AS earlier_peak, greatest(p.peak - coalesce(max(e.peak), 0), 0) AS gained
FROM peaks p LEFT JOIN peaks e ON e.company_id = p.company_id AND e.match_id = p.match_id AND e.ym < p.ym
GROUP BY p.company_id, p.match_id, p.ym, p.peak
