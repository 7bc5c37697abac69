-- Reference result of the sequence_quality_report job, for DuckDB over the input tables as views.
SELECT protein_id,
  nullif(regexp_replace(upper(regexp_replace(sequence, '\s+', '', 'g')), '\*+$', ''), '') IS NULL AS missing,
  coalesce(regexp_matches(sequence, '[a-z]'), false) AS lower_case,
  coalesce(regexp_matches(sequence, '\s'), false) AS white_space,
  coalesce(contains(sequence, '*'), false) AS stop,
  coalesce(length(regexp_replace(nullif(regexp_replace(upper(regexp_replace(sequence, '\s+', '', 'g')), '\*+$', ''), ''), '[ACDEFGHIKLMNPQRSTVWY]', '', 'g')), 0)::BIGINT AS nonstandard,
  coalesce(length(nullif(regexp_replace(upper(regexp_replace(sequence, '\s+', '', 'g')), '\*+$', ''), '')), 0)::INTEGER AS clean_length
FROM proteins
