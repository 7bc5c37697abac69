-- Reference result of the imported_term_scores job, for DuckDB over the input tables as views.
SELECT report_id, study_id, library, term,
  CASE WHEN regexp_full_match(regexp_replace(overlap, '^\s+|\s+$', '', 'g'), '[0-9]+/[0-9]+') THEN CAST(split_part(regexp_replace(overlap, '^\s+|\s+$', '', 'g'), '/', 1) AS INTEGER) END AS observed,
  CASE WHEN regexp_full_match(regexp_replace(overlap, '^\s+|\s+$', '', 'g'), '[0-9]+/[0-9]+') THEN CAST(split_part(regexp_replace(overlap, '^\s+|\s+$', '', 'g'), '/', 2) AS INTEGER) END AS pathway_size,
  round(CASE WHEN adjusted_p_value IS NULL THEN NULL
       WHEN library = 'pathway_atlas_2026' THEN (CASE WHEN adjusted_p_value = 0 THEN 'Infinity'::DOUBLE ELSE -log10(adjusted_p_value) END)
       ELSE -log10(greatest(adjusted_p_value, 1e-10::DOUBLE)) END, 9) AS neg_log10_padj
FROM term_reports
