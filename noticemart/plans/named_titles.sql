-- Titles with the folded names that reports use: the canonical one and their own.
SELECT *, rtrim(lower(coalesce(map_title, meta_title, 'unknown')), ' ') AS title,
       rtrim(lower(coalesce(meta_title, 'unknown')), ' ') AS own_title
FROM titles
