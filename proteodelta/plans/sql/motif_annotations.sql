-- Reference result of the motif_annotations job, for DuckDB over the input tables as views.
WITH seqrows AS (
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
)
SELECT gene, motif, pattern, role, hits FROM hits
