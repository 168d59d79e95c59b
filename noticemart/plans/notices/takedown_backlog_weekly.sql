-- Each Friday's open matches per site, found by testing every match against every Friday.
WITH open_matches AS (
    SELECT m.*, audit, (
        SELECT count(DISTINCT notice_id) FROM notice_items n
        WHERE n.match_id = m.id AND n.company_id = m.company_id AND send_at < audit
          AND lower(notice_status) IN ('sent', 'saved', 'removed', 'submitted')) AS notices
    FROM matched_videos m, generate_series(DATE '2015-03-06', DATE '2016-06-03', INTERVAL 7 DAY) AS fridays(audit)
    WHERE hide_flag = 2 AND site_id IS NOT NULL AND first_send_notice_date < audit
      AND (takeoff_time IS NULL OR takeoff_time >= audit)
)
SELECT company_id, audit::DATE AS audit_date, site_id, count(*) AS open_matches,
       coalesce(sum(view_count), 0)::BIGINT AS views, coalesce(sum(clip_duration), 0)::BIGINT AS clip_seconds,
       sum(notices)::BIGINT AS notices_sent, date_sub('day', min(first_send_notice_date), audit)::INT AS oldest_days
FROM open_matches GROUP BY company_id, audit, site_id
