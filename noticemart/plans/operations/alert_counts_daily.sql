-- Answered and unanswered alerts per day.
SELECT file_day AS report_day, count(*) AS page_count, sum(len(string_split(used, '已响应')) - 1)::BIGINT AS answered,
       sum(len(string_split(used, '未响应')) - 1)::BIGINT AS unanswered, answered + unanswered AS alerts
FROM (SELECT *, string_split(body, 'Active down')[1] AS used FROM inbox_files WHERE file_kind = 'alert_page')
GROUP BY file_day
