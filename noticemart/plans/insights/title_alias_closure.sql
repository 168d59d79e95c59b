-- Each title's final name, by walking its aliases step by step, and the infringements under that name.
-- uses: named_titles
WITH RECURSIVE aliases AS (
    SELECT company_id, own_title AS name, min(rtrim(lower(map_title), ' ')) AS alias
    FROM named_titles WHERE map_title IS NOT NULL GROUP BY ALL
), reaches(company_id, name, reached) AS (
    SELECT company_id, name, alias FROM aliases
    UNION
    SELECT r.company_id, r.name, a.alias FROM reaches r
    JOIN aliases a ON a.company_id = r.company_id AND a.name = r.reached
), ends AS (
    SELECT company_id, name, min(reached) AS canonical FROM reaches r
    WHERE NOT EXISTS (SELECT 1 FROM aliases a WHERE a.company_id = r.company_id AND a.name = r.reached)
       OR EXISTS (SELECT 1 FROM reaches l WHERE l.company_id = r.company_id AND l.name = r.reached
           AND l.reached = r.reached)
    GROUP BY ALL
), resolved AS (
    SELECT t.id AS title_id, t.company_id, coalesce(e.canonical, own_title) AS canonical,
           (SELECT count(*) FROM matched_videos m WHERE m.title_id = t.id AND hide_flag = 2) AS own_infringing
    FROM named_titles t LEFT JOIN ends e ON e.company_id = t.company_id AND e.name = t.own_title
)
SELECT *, count(*) OVER family AS family_titles, (sum(own_infringing) OVER family)::BIGINT AS family_infringing
FROM resolved WINDOW family AS (PARTITION BY company_id, canonical)
