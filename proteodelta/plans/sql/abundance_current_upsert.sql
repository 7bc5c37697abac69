-- Reference result of the abundance_current_upsert job, for DuckDB over the input tables as views.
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
)
SELECT * FROM cur
