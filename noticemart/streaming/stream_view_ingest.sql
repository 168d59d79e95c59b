-- The last delivery for every match and day.
SELECT match_id, report_at, company_id, title_id, site_id, hide_flag, view_count, loaded_at
FROM daily_views WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, report_at
    ORDER BY loaded_at DESC, view_count DESC NULLS LAST, hide_flag DESC NULLS LAST, company_id DESC,
             title_id DESC NULLS LAST, site_id DESC NULLS LAST) = 1
