-- Reference result of the pathway_direction_counts job, for DuckDB over the input tables as views.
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
sig AS (SELECT * FROM de WHERE p_value < 0.1::DOUBLE AND abs(log2fc) >= 0.585::DOUBLE),
cats AS (
  SELECT *, CASE WHEN p_value < 0.1::DOUBLE AND log2fc >= 0.585::DOUBLE THEN 'Upregulated'
                 WHEN p_value < 0.1::DOUBLE AND log2fc <= -0.585::DOUBLE THEN 'Downregulated'
                 ELSE 'Nonsignificant' END AS category
  FROM de
),
gl AS (SELECT DISTINCT study_id, upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS gene
    FROM (SELECT study_id, unnest(string_split(coalesce(gene, ''), ';')) AS piece FROM sig) p
    WHERE upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) NOT IN ('', 'NAN')),
memb AS (
  SELECT DISTINCT library, term, upper(regexp_replace(g, '^\s+|\s+$', '', 'g')) AS gene
  FROM (SELECT library, term, unnest(genes) AS g FROM pathways) x
  WHERE g IS NOT NULL AND upper(regexp_replace(g, '^\s+|\s+$', '', 'g')) <> ''
),
libgenes AS (SELECT DISTINCT library, gene FROM memb),
q AS (
  SELECT g.study_id, l.library, g.gene FROM gl g JOIN libgenes l ON l.gene = g.gene
  WHERE length(g.gene) >= CASE WHEN l.library = 'pathway_atlas_2026' THEN 1 ELSE 2 END
),
sizes AS (SELECT library, term, count(*) AS term_size FROM memb GROUP BY 1, 2),
ovl AS (
  SELECT q.study_id, q.library, m.term, count(*) AS overlap_count, any_value(s.term_size) AS term_size, list_sort(list(q.gene)) AS genes
  FROM q JOIN memb m ON m.library = q.library AND m.gene = q.gene JOIN sizes s ON s.library = m.library AND s.term = m.term
  GROUP BY 1, 2, 3
),
qs AS (SELECT study_id, library, count(*) AS query_size FROM q GROUP BY 1, 2),
univ AS (SELECT library, count(DISTINCT gene) AS universe_size FROM memb GROUP BY 1),
base AS (
  SELECT o.*, qs.query_size, u.universe_size,
    o.overlap_count AS ov, u.universe_size AS pop, o.term_size AS mk, qs.query_size AS dr
  FROM ovl o JOIN qs ON qs.study_id = o.study_id AND qs.library = o.library JOIN univ u ON u.library = o.library
),
scored AS (
  SELECT *, least(1.0::DOUBLE, list_sum(list_transform(range(ov, least(mk, dr) + 1), lambda i: exp((CASE WHEN least(i, mk - (i)) = 0 THEN 0.0::DOUBLE ELSE list_sum(list_transform(range(1, least(i, mk - (i)) + 1), lambda j: ln((mk - least(i, mk - (i)) + j)::DOUBLE / j))) END) + (CASE WHEN least(dr - i, pop - mk - (dr - i)) = 0 THEN 0.0::DOUBLE ELSE list_sum(list_transform(range(1, least(dr - i, pop - mk - (dr - i)) + 1), lambda j: ln((pop - mk - least(dr - i, pop - mk - (dr - i)) + j)::DOUBLE / j))) END) - (CASE WHEN least(dr, pop - (dr)) = 0 THEN 0.0::DOUBLE ELSE list_sum(list_transform(range(1, least(dr, pop - (dr)) + 1), lambda j: ln((pop - least(dr, pop - (dr)) + j)::DOUBLE / j))) END))))) AS p_value,
    CASE WHEN (mk - ov) * (dr - ov) <> 0 THEN (ov * (pop - mk - dr + ov))::DOUBLE / ((mk - ov) * (dr - ov))::DOUBLE END AS odds_ratio
  FROM base
),
adj AS (
  SELECT *, least(1.0::DOUBLE, min(p_value * m / f) OVER (PARTITION BY study_id, library ORDER BY p_value DESC
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS p_adj
  FROM (SELECT *, count(*) OVER (PARTITION BY study_id, library) AS m,
               count(*) OVER (PARTITION BY study_id, library ORDER BY p_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
        FROM scored) x
),
enr AS (
  SELECT *, overlap_count::VARCHAR || '/' || term_size::VARCHAR AS overlap,
    CASE WHEN odds_ratio IS NOT NULL THEN (CASE WHEN p_value = 0 THEN 'Infinity'::DOUBLE ELSE -ln(p_value) END) * odds_ratio END AS combined_score
  FROM adj
),
fc AS (
  SELECT study_id, gene, min(log2fc) AS log2fc FROM (
    SELECT study_id, upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS gene, log2fc
    FROM (SELECT study_id, log2fc, unnest(string_split(coalesce(gene, ''), ';')) AS piece FROM sig) p
  ) q2 WHERE gene NOT IN ('', 'NAN') GROUP BY 1, 2
),
ex AS (SELECT study_id, library, term, overlap_count, unnest(genes) AS gene FROM ovl)
SELECT ex.study_id, ex.library, ex.term, any_value(ex.overlap_count) AS overlap_count,
  count(*) FILTER (WHERE fc.log2fc > 0) AS up_genes, count(*) FILTER (WHERE fc.log2fc < 0) AS down_genes
FROM ex LEFT JOIN fc ON fc.study_id = ex.study_id AND fc.gene = ex.gene
GROUP BY 1, 2, 3
