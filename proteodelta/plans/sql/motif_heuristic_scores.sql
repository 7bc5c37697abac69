-- Reference result of the motif_heuristic_scores job, for DuckDB over the input tables as views.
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
seqrows AS (
  SELECT upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene, protein_id, nullif(regexp_replace(upper(regexp_replace(sequence, '\s+', '', 'g')), '\*+$', ''), '') AS sequence FROM proteins
),
seqs AS (
  SELECT gene, protein_id, sequence, length(sequence)::INTEGER AS length FROM (
    SELECT *, row_number() OVER (PARTITION BY gene ORDER BY length(sequence) DESC, protein_id) AS rn
    FROM seqrows WHERE gene IS NOT NULL AND gene <> '' AND sequence IS NOT NULL) x WHERE rn = 1
),
catalog(motif, pattern, role) AS (VALUES
    ('PKA', '[RS][KR][T][S]', 'Kinase site'),
    ('PKC', '[KR][ST]', 'Kinase site'),
    ('CDK', '[ST]P[KR]', 'Kinase site'),
    ('MAPK', 'P[TS]P', 'Kinase site'),
    ('CK1', '[ST][ST][ST]', 'Kinase site'),
    ('ATM/ATR', 'SQ[TQ]', 'Kinase site'),
    ('DUB', 'G[GST][GST]', 'Ubiquitination'),
    ('UBA', 'LAL', 'Ubiquitination'),
    ('SUMO', '[VIL][K][DE]', 'SUMOylation'),
    ('KAc', 'K[A-V]', 'Acetylation'),
    ('SH3', '[RK]{2,3}[PL][AP]', 'Structural'),
    ('SH2', 'Y[ED]', 'Structural'),
    ('WW', 'PP[PY]', 'Structural')
),
hits AS (
  SELECT s.gene, c.motif, s.length, len(regexp_extract_all(s.sequence, c.pattern))::BIGINT AS hits,
         len(regexp_extract_all(s.sequence, c.pattern))::BIGINT / s.length * 1000.0::DOUBLE AS density, c.pattern, c.role
  FROM seqs s CROSS JOIN catalog c
),
measured AS (SELECT DISTINCT study_id, upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS gene
    FROM (SELECT study_id, unnest(string_split(coalesce(gene, ''), ';')) AS piece FROM cur) p
    WHERE upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) NOT IN ('', 'NAN')),
fg AS (SELECT study_id, gene FROM gl WHERE length(gene) >= 2 AND gene IN (SELECT gene FROM seqs)),
bg AS (
  SELECT study_id, gene FROM measured WHERE length(gene) >= 2 AND gene IN (SELECT gene FROM seqs)
  EXCEPT SELECT study_id, gene FROM fg
),
grp AS (SELECT study_id, gene, 'foreground' AS grp FROM fg UNION ALL SELECT study_id, gene, 'background' FROM bg),
totals AS (
  SELECT g.study_id, h.motif,
    coalesce(sum(CASE WHEN grp = 'foreground' THEN hits END), 0)::BIGINT AS sig_count,
    count(*) FILTER (WHERE grp = 'foreground') AS sig_proteins,
    avg(CASE WHEN grp = 'foreground' THEN density END) AS sig_density,
    coalesce(sum(CASE WHEN grp = 'background' THEN hits END), 0)::BIGINT AS bg_count,
    count(*) FILTER (WHERE grp = 'background') AS bg_proteins,
    avg(CASE WHEN grp = 'background' THEN density END) AS bg_density
  FROM grp g JOIN hits h ON h.gene = g.gene GROUP BY 1, 2
),
heur AS (
  SELECT study_id, motif,
    CASE WHEN sig_count = 0 AND bg_count = 0 THEN NULL
         WHEN bg_count = 0 THEN 'Infinity'::DOUBLE
         ELSE (sig_count::DOUBLE / (sig_proteins::DOUBLE - sig_count::DOUBLE + 1e-6::DOUBLE))
              / (bg_count::DOUBLE / (bg_proteins::DOUBLE - bg_count::DOUBLE + 1e-6::DOUBLE)) END AS odds_ratio,
    1.0::DOUBLE - exp(-(sig_count::DOUBLE * bg_proteins::DOUBLE) / (sig_proteins::DOUBLE * bg_count::DOUBLE + 1e-6::DOUBLE)) AS p_value
  FROM totals
)
SELECT study_id, motif, round(odds_ratio, 9) AS odds_ratio, round(p_value, 9) AS p_value,
  round(CASE WHEN p_value = 0 THEN 'Infinity'::DOUBLE ELSE -log10(p_value) + 0.0::DOUBLE END, 9) AS neg_log10_p FROM heur
