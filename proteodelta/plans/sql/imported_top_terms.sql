-- Reference result of the imported_top_terms job, for DuckDB over the input tables as views.
SELECT study_id, library, rank::INTEGER AS rank, report_id, term, round(adjusted_p_value, 9) AS adjusted_p_value, round(p_value, 9) AS p_value FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id, library ORDER BY adjusted_p_value ASC NULLS LAST, p_value ASC NULLS LAST, term, report_id) AS rank
  FROM term_reports) x WHERE rank <= 20
