-- Reference result of the global_node_degrees job, for DuckDB over the input tables as views.
WITH edges AS (
  SELECT least(a, b) AS node1, greatest(a, b) AS node2, max(tscore) AS score
  FROM (SELECT upper(regexp_replace(name_a, '^\s+|\s+$', '', 'g')) AS a, upper(regexp_replace(name_b, '^\s+|\s+$', '', 'g')) AS b, tscore FROM protein_links) x
  WHERE a <> b GROUP BY 1, 2
)
SELECT node, count(*) AS degree FROM (
  SELECT node1 AS node FROM edges WHERE score >= 0.7::DOUBLE UNION ALL SELECT node2 FROM edges WHERE score >= 0.7::DOUBLE) x GROUP BY 1
