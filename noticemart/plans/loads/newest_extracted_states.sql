-- The newest accepted line of each match, and how many lines it has.
-- uses: match_extract_load
SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM match_extract_load WHERE accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, file_path DESC, line_no DESC) = 1
