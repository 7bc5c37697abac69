-- Reference result of the export_validation_report job, for DuckDB over the input tables as views.
WITH rowsx AS (
  SELECT *, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s1, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s2, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s3, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r1, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r2, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r3, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END AS mc, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s1, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s2, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s3, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r1, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r2, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r3, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 THEN 1 ELSE 0 END AS zc,
    NOT EXISTS (SELECT 1 FROM (SELECT unnest(string_split(coalesce(a.gene, ''), ';')) AS piece) p
                WHERE upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) NOT IN ('', 'NAN')) AS no_gene
  FROM abundance a
),
distinct_rows AS (SELECT study_id, source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM abundance) d GROUP BY 1, 2)
SELECT r.study_id, r.source_file, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows, count(DISTINCT protein_id) AS distinct_keys,
  count(*) FILTER (WHERE no_gene) AS missing_gene, sum(mc)::BIGINT AS missing_cells, sum(zc)::BIGINT AS zero_cells,
  min(exported_at) AS first_exported_at, max(loaded_at) AS last_loaded_at
FROM rowsx r JOIN distinct_rows d ON d.study_id = r.study_id AND d.source_file = r.source_file
GROUP BY 1, 2
