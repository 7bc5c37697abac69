-- Reference result of the gene_sequences job, for DuckDB over the input tables as views.
WITH seqrows AS (
  SELECT upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene, protein_id, nullif(regexp_replace(upper(regexp_replace(sequence, '\s+', '', 'g')), '\*+$', ''), '') AS sequence FROM proteins
),
seqs AS (
  SELECT gene, protein_id, sequence, length(sequence)::INTEGER AS length FROM (
    SELECT *, row_number() OVER (PARTITION BY gene ORDER BY length(sequence) DESC, protein_id) AS rn
    FROM seqrows WHERE gene IS NOT NULL AND gene <> '' AND sequence IS NOT NULL) x WHERE rn = 1
)
SELECT * FROM seqs
