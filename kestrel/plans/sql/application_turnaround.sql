-- Per run, how long landed files and their rows waited for processing.
WITH landed AS (SELECT run_id, filename, min(event_at) AS landed_at FROM application_file_log WHERE event = 'landed' GROUP BY ALL),
files AS (
  SELECT l.run_id, l.filename, date_diff('microsecond', l.landed_at, min(p.event_at)) / 1e6 AS delay
  FROM landed l LEFT JOIN application_file_log p
    ON p.run_id = l.run_id AND p.filename = l.filename AND p.event = 'processed' AND p.event_at >= l.landed_at
  GROUP BY l.run_id, l.filename, l.landed_at
),
sizes AS (SELECT run_id, filename, count(*) AS n FROM applications GROUP BY ALL)
SELECT run_id, count(*)::BIGINT AS files, count(*) FILTER (WHERE delay IS NULL)::BIGINT AS pending,
       coalesce(sum(n) FILTER (WHERE delay IS NOT NULL), 0)::BIGINT AS rows,
       sum(n * delay) / sum(n) FILTER (WHERE delay IS NOT NULL) AS avg_row_delay, max(delay) AS max_file_delay
FROM files LEFT JOIN sizes USING (run_id, filename) GROUP BY run_id
