-- Reference result of the unparsable_cells job, for DuckDB over the input tables as views.
SELECT study_id, protein_id, source_file, 's1' AS sample_column, s1 AS raw FROM abundance WHERE s1 IS NOT NULL AND NOT regexp_full_match(regexp_replace(s1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT study_id, protein_id, source_file, 's2' AS sample_column, s2 AS raw FROM abundance WHERE s2 IS NOT NULL AND NOT regexp_full_match(regexp_replace(s2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT study_id, protein_id, source_file, 's3' AS sample_column, s3 AS raw FROM abundance WHERE s3 IS NOT NULL AND NOT regexp_full_match(regexp_replace(s3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT study_id, protein_id, source_file, 'r1' AS sample_column, r1 AS raw FROM abundance WHERE r1 IS NOT NULL AND NOT regexp_full_match(regexp_replace(r1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT study_id, protein_id, source_file, 'r2' AS sample_column, r2 AS raw FROM abundance WHERE r2 IS NOT NULL AND NOT regexp_full_match(regexp_replace(r2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT study_id, protein_id, source_file, 'r3' AS sample_column, r3 AS raw FROM abundance WHERE r3 IS NOT NULL AND NOT regexp_full_match(regexp_replace(r3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
