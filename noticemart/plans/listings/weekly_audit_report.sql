-- The weekly audit of series by the state that was last saved before each Monday.
WITH weeks AS (
    SELECT monday, monday + INTERVAL 7 DAY AS next_monday
    FROM generate_series(DATE '2015-03-02', DATE '2016-05-30', INTERVAL 7 DAY) AS mondays(monday)
), moments AS (
    SELECT t.*, moment FROM titles t, (SELECT monday AS moment FROM weeks UNION SELECT next_monday FROM weeks)
), saves AS (
    SELECT m.id, moment, h.* EXCLUDE (id), rtrim(lower(coalesce(h.priority_type, 'unknown')), ' ') AS tier
    FROM moments m JOIN title_history h ON h.title_id = m.id AND h.changed_at < moment
    QUALIFY row_number() OVER (PARTITION BY m.id, moment ORDER BY changed_at DESC, h.id DESC) = 1
), states AS (
    SELECT id, moment, tier,
           CASE WHEN is_valid = 'delete' THEN 'Deleted'
                WHEN tracking_setting_id = 0 OR stop_at + INTERVAL 1 DAY <= moment THEN 'Inactive'
                WHEN start_at > moment THEN 'Requested' ELSE 'Active' END AS status
    FROM (FROM saves UNION ALL BY NAME FROM moments ANTI JOIN saves USING (id, moment))
), audited AS (
    SELECT t.company_id, monday::DATE AS week_start, t.id AS title_id, meta_title AS title,
           earlier.status AS previous_status, later.status,
           earlier.tier AS previous_tier, later.tier,
           coalesce(created_at >= monday, false) AS is_new,
           earlier.status <> later.status AS status_changed, earlier.tier <> later.tier AS tier_changed
    FROM titles t
    JOIN weeks ON created_at IS NULL OR created_at < next_monday
    JOIN states earlier ON earlier.id = t.id AND earlier.moment = monday
    JOIN states later ON later.id = t.id AND later.moment = next_monday
    WHERE lower(meta_type) = 'tv'
)
SELECT a.*, count(*) FILTER (date_trunc('week', m.created_at) = week_start) AS found,
       count(*) FILTER (date_trunc('week', m.first_send_notice_date) = week_start) AS noticed,
       count(*) FILTER (date_trunc('week', m.takeoff_time) = week_start) AS removed
FROM audited a LEFT JOIN matched_videos m ON m.title_id = a.title_id AND m.company_id = a.company_id AND m.hide_flag = 2
WHERE status = 'Active' OR is_new OR status_changed OR tier_changed
GROUP BY ALL
