-- Each data line's values under its own file's header, and how many fields it lacks or has too many.
-- uses: inbox_lines
SELECT l.file_path, l.line_no, l.fields[list_position(h.fields, 'id')] AS id,
       l.fields[list_position(h.fields, 'clip_title')] AS clip_title,
       l.fields[list_position(h.fields, 'updated_at')] AS updated_at,
       greatest(len(h.fields) - len(l.fields), 0)::INT AS missing_fields,
       greatest(len(l.fields) - len(h.fields), 0)::INT AS extra_fields
FROM inbox_lines l JOIN inbox_lines h ON h.file_path = l.file_path AND h.line_no = 1
WHERE l.file_kind = 'match_extract' AND l.line_no > 1 AND l.line <> ''
