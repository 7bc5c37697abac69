-- Reference result of the gene_set_membership job, for DuckDB over the input tables as views.
WITH memb AS (
  SELECT DISTINCT library, term, upper(regexp_replace(g, '^\s+|\s+$', '', 'g')) AS gene
  FROM (SELECT library, term, unnest(genes) AS g FROM pathways) x
  WHERE g IS NOT NULL AND upper(regexp_replace(g, '^\s+|\s+$', '', 'g')) <> ''
)
SELECT * FROM memb
