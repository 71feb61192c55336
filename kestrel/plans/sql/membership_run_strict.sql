-- Validated applications under the written requirements, with the failed rules.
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
  SELECT *,
    NOT coalesce(regexp_full_match(regexp_replace(mobile_no, '\s+', '', 'g'), '[0-9]{8}'), false) AS mf,
    dob IS NULL AS bf,
    NOT coalesce(regexp_matches(email, '(?i)^[^@\s]+@[^@\s]+\.(com|net)$'), false) AS ef,
    NOT coalesce(position(' ' IN clean) > 0, false) AS nf,
    coalesce(dob <= DATE '2004-01-01', false) AS above_18
  FROM d
),
f AS (
  SELECT *, mf OR bf OR ef OR nf AS bad,
    CASE WHEN NOT nf THEN split_part(clean, ' ', 1) END AS first_name,
    CASE WHEN NOT nf THEN string_split(clean, ' ')[-1] END AS last_name
  FROM e
)
SELECT CASE WHEN NOT bad AND above_18 THEN last_name || '_' || substr(sha256(strftime(dob, '%Y%m%d')), 1, 5) ELSE '' END AS membership_id,
       first_name, last_name, email, mobile_no, strftime(dob, '%Y%m%d') AS date_of_birth, above_18, filename, bad AS badRecord,
       list_filter([CASE WHEN mf THEN 'mobile' END, CASE WHEN bf THEN 'birth_date' END, CASE WHEN ef THEN 'email' END,
                    CASE WHEN nf THEN 'name' END, CASE WHEN dob IS NOT NULL AND NOT above_18 THEN 'under_age' END],
                   lambda x: x IS NOT NULL) AS failed_rules,
       run_id
FROM f
