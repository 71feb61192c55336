-- One row per JSON object of each payload body that is a JSON array.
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
SELECT payload_id, Date, Country, Cases, TotalCases, Location_Lat, Location_Lon FROM flat
