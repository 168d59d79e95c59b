"""Explicit DDL schemas for the source tables. Schema inference is never used."""

SCHEMAS = {
    "sites": """
        id bigint, website_name string, display_name string, map_name string, website_type string,
        website_domain string, homepage string, country_name string, is_focus boolean, listed_from date,
        ranks array<struct<create_date: date, site_rank: bigint, top_country: string>>
    """,
    "titles": """
        id bigint, company_id bigint, meta_type string, meta_title string, map_title string, meta_duration bigint,
        is_valid string, priority_type string, tracking_setting_id bigint, release_date date,
        start_at timestamp_ntz, stop_at timestamp_ntz, created_at timestamp_ntz, tracking_lists array<string>,
        instances array<struct<instance_duration: bigint, created_at: timestamp_ntz>>
    """,
    "title_history": """
        id bigint, title_id bigint, changed_at timestamp_ntz, priority_type string, tracking_setting_id bigint,
        is_valid string, start_at timestamp_ntz, stop_at timestamp_ntz
    """,
    "matched_videos": """
        id bigint, company_id bigint, title_id bigint, site_id bigint, file_id bigint, key_id string, poster string,
        content_type string, hide_flag bigint, view_count bigint, count_send_notice bigint, clip_duration bigint,
        clip_size bigint, matched_duration bigint, matched_video_duration bigint, matched_audio_duration bigint,
        clip_url string, download_url string, clip_title string, notes string, torrent_urls array<string>,
        is_in_takedown_queue string, is_content_rule_applied string, is_poster_whitelist_filtered string,
        post_date timestamp_ntz, first_send_notice_date timestamp_ntz, last_send_notice_date timestamp_ntz,
        takeoff_time timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, is_archived boolean
    """,
    "file_items": """
        id bigint, file_id bigint, site_id bigint, file_name string, file_size bigint, clip_url string,
        takeoff_time timestamp_ntz, takeoff_type string
    """,
    "link_urls": """
        id bigint, match_id bigint, company_id bigint, site_id bigint, link_url string, item_count bigint,
        count_send_notice bigint, first_send_notice_date timestamp_ntz, takeoff_time timestamp_ntz,
        created_at timestamp_ntz
    """,
    "search_hits": """
        id bigint, hit_store string, match_id bigint, company_id bigint, site_id bigint, link_id bigint,
        item_id bigint, count_send_notice bigint, first_send_notice_date timestamp_ntz, takeoff_time timestamp_ntz,
        created_at timestamp_ntz
    """,
    "notice_items": """
        notice_id bigint, match_id bigint, company_id bigint, created_at timestamp_ntz, send_at timestamp_ntz,
        notice_status string, mail_subjects array<string>
    """,
    "p2p_sightings": """
        id bigint, company_id bigint, title_id bigint, protocol_hash string, peer_ip_address string, isp_name string,
        country_code int, country_name string, created_at timestamp_ntz, first_notice_send_time timestamp_ntz
    """,
    "view_history": "match_id bigint, company_id bigint, created_at timestamp_ntz, view_count bigint",
    "daily_views": """
        match_id bigint, company_id bigint, title_id bigint, site_id bigint, report_at date, hide_flag bigint,
        view_count bigint, estimated_viewcount decimal(28,8), cms_count bigint, cms_views bigint,
        loaded_at timestamp_ntz
    """,
    "query_tasks": """
        id bigint, data_center string, account_id bigint, task_status string, clip_duration bigint,
        query_count bigint, created_at timestamp_ntz, end_query_time timestamp_ntz, fetch_time timestamp_ntz,
        task_results array<struct<content_type: string, created_at: timestamp_ntz>>
    """,
    "inbox_files": "file_path string, file_kind string, file_day date, body string",
}
