-- Reference result of the study_reference_check job, for DuckDB over the input tables as views.
WITH a AS (SELECT study_id, count(*) AS n FROM abundance WHERE study_id NOT IN (SELECT study_id FROM studies WHERE study_id IS NOT NULL) GROUP BY 1),
r AS (SELECT study_id, count(*) AS n FROM term_reports WHERE study_id NOT IN (SELECT study_id FROM studies WHERE study_id IS NOT NULL) GROUP BY 1)
SELECT coalesce(a.study_id, r.study_id) AS study_id, coalesce(a.n, 0) AS abundance_rows, coalesce(r.n, 0) AS report_rows
FROM a FULL OUTER JOIN r ON a.study_id = r.study_id
