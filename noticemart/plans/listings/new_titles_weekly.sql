-- Each media instance of each title, by the week the title was added.
SELECT id AS title_id, position::INT AS instance_no, date_trunc('week', created_at)::DATE AS week_start, meta_duration,
       instance.instance_duration, instance.created_at AS instance_created_at
FROM (SELECT *, unnest(instances) AS instance, generate_subscripts(instances, 1) AS position FROM titles)
WHERE created_at IS NOT NULL AND instance IS NOT NULL
