-- Reference result of the row_zscores job, for DuckDB over the input tables as views.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY study_id, protein_id
    ORDER BY exported_at DESC NULLS LAST, loaded_at DESC NULLS LAST, source_file DESC NULLS LAST,
             gene DESC NULLS LAST, s1 DESC NULLS LAST, s2 DESC NULLS LAST, s3 DESC NULLS LAST,
             r1 DESC NULLS LAST, r2 DESC NULLS LAST, r3 DESC NULLS LAST) AS rn
  FROM abundance
),
cur AS (
  SELECT study_id, protein_id, gene,
    CASE WHEN regexp_full_match(regexp_replace(s1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s1,
    CASE WHEN regexp_full_match(regexp_replace(s2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s2,
    CASE WHEN regexp_full_match(regexp_replace(s3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s3,
    CASE WHEN regexp_full_match(regexp_replace(r1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r1,
    CASE WHEN regexp_full_match(regexp_replace(r2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r2,
    CASE WHEN regexp_full_match(regexp_replace(r3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r3,
    source_file, exported_at, loaded_at
  FROM ranked WHERE rn = 1
),
d AS (SELECT c.*, st.replicates FROM cur c JOIN studies st ON st.study_id = c.study_id),
comp AS (SELECT * FROM d WHERE (NOT (replicates >= 1) OR s1 IS NOT NULL) AND (NOT (replicates >= 2) OR s2 IS NOT NULL) AND (NOT (replicates >= 3) OR s3 IS NOT NULL) AND (NOT (replicates >= 1) OR r1 IS NOT NULL) AND (NOT (replicates >= 2) OR r2 IS NOT NULL) AND (NOT (replicates >= 3) OR r3 IS NOT NULL)),
mz AS (SELECT *, ((CASE WHEN replicates >= 1 THEN s1 ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 2 THEN s2 ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 3 THEN s3 ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 1 THEN r1 ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 2 THEN r2 ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 3 THEN r3 ELSE 0.0::DOUBLE END)) / (replicates * 2) AS mu FROM comp),
sz AS (SELECT *, sqrt(((CASE WHEN replicates >= 1 THEN (s1 - mu) * (s1 - mu) ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 2 THEN (s2 - mu) * (s2 - mu) ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 3 THEN (s3 - mu) * (s3 - mu) ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 1 THEN (r1 - mu) * (r1 - mu) ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 2 THEN (r2 - mu) * (r2 - mu) ELSE 0.0::DOUBLE END) + (CASE WHEN replicates >= 3 THEN (r3 - mu) * (r3 - mu) ELSE 0.0::DOUBLE END)) / (replicates * 2)) AS sd FROM mz),
zl AS (SELECT study_id, protein_id, 'SEN1' AS sample, CASE WHEN sd = 0 THEN 0.0::DOUBLE ELSE (s1 - mu) / sd END AS z, sd = 0 AS constant FROM sz WHERE replicates >= 1
  UNION ALL SELECT study_id, protein_id, 'SEN2' AS sample, CASE WHEN sd = 0 THEN 0.0::DOUBLE ELSE (s2 - mu) / sd END AS z, sd = 0 AS constant FROM sz WHERE replicates >= 2
  UNION ALL SELECT study_id, protein_id, 'SEN3' AS sample, CASE WHEN sd = 0 THEN 0.0::DOUBLE ELSE (s3 - mu) / sd END AS z, sd = 0 AS constant FROM sz WHERE replicates >= 3
  UNION ALL SELECT study_id, protein_id, 'RES1' AS sample, CASE WHEN sd = 0 THEN 0.0::DOUBLE ELSE (r1 - mu) / sd END AS z, sd = 0 AS constant FROM sz WHERE replicates >= 1
  UNION ALL SELECT study_id, protein_id, 'RES2' AS sample, CASE WHEN sd = 0 THEN 0.0::DOUBLE ELSE (r2 - mu) / sd END AS z, sd = 0 AS constant FROM sz WHERE replicates >= 2
  UNION ALL SELECT study_id, protein_id, 'RES3' AS sample, CASE WHEN sd = 0 THEN 0.0::DOUBLE ELSE (r3 - mu) / sd END AS z, sd = 0 AS constant FROM sz WHERE replicates >= 3)
SELECT study_id, protein_id, sample, round(z, 9) AS z FROM zl
