-- Each site's last listed entry of the newest rank snapshot.
-- uses: rank_entries
SELECT * FROM rank_entries
WHERE create_date = (SELECT max(create_date) FROM rank_entries)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY position DESC) = 1
