-- Per run: rows accepted under the legacy rules, under the written requirements, and by only one.
WITH d AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(date_of_birth, '%Y/%m/%d')::DATE END,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y')::DATE END,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(date_of_birth, '%m-%d-%Y')::DATE END,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(date_of_birth, '%d-%m-%Y')::DATE END
  ) AS dob,
  string_split(name, '.') AS pieces,
  trim(regexp_replace(
    regexp_replace(trim(regexp_replace(name, '\s+', ' ', 'g')), '(?i)^(Mr|Mrs|Ms|Miss|Dr)\.?( |$)', ''),
    '(?i)(^| )(Jr|Sr|II|III|IV|MD|PhD)\.?$', '')) AS clean
  FROM applications
),
e AS (
  SELECT run_id, dob,
    NOT coalesce(length(regexp_replace(mobile_no, '\s+', '', 'g')) = 8, false) AS c_mf,
    coalesce(NOT regexp_matches(email, '.+@.+\.com|.biz'), false) AS c_ef,
    string_split(trim(CASE WHEN pieces[1] IN ('Mr', 'Dr', 'Mrs') THEN pieces[2] ELSE pieces[1] END), ' ')[2] AS c_last,
    NOT coalesce(regexp_full_match(regexp_replace(mobile_no, '\s+', '', 'g'), '[0-9]{8}'), false) AS s_mf,
    NOT coalesce(regexp_matches(email, '(?i)^[^@\s]+@[^@\s]+\.(com|net)$'), false) AS s_ef,
    NOT coalesce(position(' ' IN clean) > 0, false) AS s_nf
  FROM d
),
f AS (
  SELECT run_id,
    NOT (c_mf OR dob IS NULL OR c_ef) AND coalesce(dob <= DATE '2003-01-01', false) AND c_last IS NOT NULL AS c_ok,
    NOT (s_mf OR dob IS NULL OR s_ef OR s_nf) AND coalesce(dob <= DATE '2004-01-01', false) AS s_ok
  FROM e
)
SELECT run_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE c_ok)::BIGINT AS compat_accepted,
       count(*) FILTER (WHERE s_ok)::BIGINT AS strict_accepted,
       count(*) FILTER (WHERE c_ok AND NOT s_ok)::BIGINT AS compat_only,
       count(*) FILTER (WHERE s_ok AND NOT c_ok)::BIGINT AS strict_only
FROM f GROUP BY run_id
