-- Reference result of the imported_significant_term_counts job, for DuckDB over the input tables as views.
SELECT study_id, library, count(*) AS reports, count(*) FILTER (WHERE adjusted_p_value < 0.05::DOUBLE) AS significant
FROM term_reports GROUP BY 1, 2
