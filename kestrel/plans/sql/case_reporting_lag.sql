-- Per country: records' delay between the end of their day and the first fetch holding them.
WITH recs AS (
  SELECT p.payload_id, p.fetched_at, e AS r
  FROM case_payloads p, unnest(CASE WHEN json_valid(p.body) AND json_type(p.body::JSON) = 'ARRAY' THEN (p.body::JSON)::JSON[] END) AS u(e)
  WHERE json_type(e) = 'OBJECT'
),
flat AS (
  SELECT payload_id, fetched_at,
         r->>'$.Date' AS Date, r->>'$.Country' AS Country,
         TRY_CAST(TRY_CAST(r->>'$.Cases' AS DOUBLE) AS BIGINT) AS Cases,
         TRY_CAST(TRY_CAST(r->>'$.TotalCases' AS DOUBLE) AS BIGINT) AS TotalCases,
         TRY_CAST(r->>'$.Location.Lat' AS DOUBLE) AS Location_Lat,
         TRY_CAST(r->>'$.Location.Lon' AS DOUBLE) AS Location_Lon
  FROM recs
)
, days AS (
  SELECT Country, day, min(fetched_at) AS first_fetch FROM (
    SELECT *, CASE WHEN regexp_full_match(substr(Date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(Date, 1, 10), '%Y-%m-%d')::DATE END AS day FROM flat
  ) WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT Country, count(*)::BIGINT AS days,
       avg(date_diff('microsecond', (day + 1)::TIMESTAMP, first_fetch)::DOUBLE / 3600000000.0) AS avg_lag_hours,
       max(date_diff('microsecond', (day + 1)::TIMESTAMP, first_fetch)::DOUBLE / 3600000000.0) AS max_lag_hours
FROM days GROUP BY Country
