-- Reference result of the bh_adjusted_pvalues job, for DuckDB over the input tables as views.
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
means AS (
  SELECT *,
    CASE WHEN ns > 0 THEN (coalesce(s1, 0.0::DOUBLE) + coalesce(s2, 0.0::DOUBLE) + coalesce(s3, 0.0::DOUBLE)) / ns END AS mean_s,
    CASE WHEN nr > 0 THEN (coalesce(r1, 0.0::DOUBLE) + coalesce(r2, 0.0::DOUBLE) + coalesce(r3, 0.0::DOUBLE)) / nr END AS mean_r
  FROM (SELECT *,
      (CASE WHEN s1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN s2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN s3 IS NOT NULL THEN 1 ELSE 0 END) AS ns,
      (CASE WHEN r1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN r2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN r3 IS NOT NULL THEN 1 ELSE 0 END) AS nr,
      r1 - s1 AS d1, r2 - s2 AS d2, r3 - s3 AS d3
    FROM cur) x
),
pairs AS (
  SELECT *, CASE WHEN n_pairs > 0 THEN (coalesce(d1, 0.0::DOUBLE) + coalesce(d2, 0.0::DOUBLE) + coalesce(d3, 0.0::DOUBLE)) / n_pairs END AS mean_diff
  FROM (SELECT *, (CASE WHEN d1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN d2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN d3 IS NOT NULL THEN 1 ELSE 0 END) AS n_pairs FROM means) y
),
sds AS (
  SELECT *, sqrt((CASE WHEN d1 IS NOT NULL THEN (d1 - mean_diff) * (d1 - mean_diff) ELSE 0.0::DOUBLE END
               + CASE WHEN d2 IS NOT NULL THEN (d2 - mean_diff) * (d2 - mean_diff) ELSE 0.0::DOUBLE END
               + CASE WHEN d3 IS NOT NULL THEN (d3 - mean_diff) * (d3 - mean_diff) ELSE 0.0::DOUBLE END) / (n_pairs - 1)) AS sd
  FROM pairs
),
tstat AS (
  SELECT *,
    CASE WHEN n_pairs < 2 THEN NULL
         WHEN mean_diff = 0 AND sd = 0 THEN NULL
         WHEN sd = 0 THEN sign(mean_diff) * 'Infinity'::DOUBLE
         ELSE mean_diff / (sd / sqrt(n_pairs::DOUBLE)) END AS t,
    CASE WHEN n_pairs >= 2 THEN n_pairs - 1 END AS df
  FROM sds
),
de AS (
  SELECT study_id, protein_id, gene, s1, s2, s3, r1, r2, r3, mean_s, mean_r, mean_r - mean_s AS log2fc,
    n_pairs, mean_diff, t, df,
    CASE WHEN t IS NULL OR df IS NULL THEN NULL
         WHEN isinf(t) THEN 0.0::DOUBLE
         WHEN df = 1 THEN 0.6366197723675814::DOUBLE * atan2(1.0::DOUBLE, abs(t))
         WHEN df = 2 THEN 2.0::DOUBLE / (sqrt(2.0::DOUBLE + t * t) * (sqrt(2.0::DOUBLE + t * t) + abs(t)))
    END AS p_value
  FROM tstat
),
ranked_p AS (
  SELECT *, count(*) OVER (PARTITION BY study_id) AS m,
         count(*) OVER (PARTITION BY study_id ORDER BY p_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM de WHERE p_value IS NOT NULL
),
adj AS (
  SELECT study_id, protein_id,
    least(1.0::DOUBLE, min(p_value * m / f) OVER (PARTITION BY study_id ORDER BY p_value DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS p_adj
  FROM ranked_p
)
SELECT d.study_id, d.protein_id, d.gene, round(d.log2fc, 9) AS log2fc, round(d.p_value, 9) AS p_value, round(a.p_adj, 9) AS p_adj
FROM de d LEFT JOIN adj a ON a.study_id = d.study_id AND a.protein_id = d.protein_id
