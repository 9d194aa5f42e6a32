gene_models AS (
  SELECT genome, target_name AS protein, list_sort(list(DISTINCT query_name)) AS models
  FROM hits GROUP BY genome, target_name)
SELECT c.genome, c.scaffold, c.first_protein_id, o.protein_id, o.protein, o.start_bp, o.end_bp, o.strand,
       o.protein_id BETWEEN c.first_protein_id AND c.last_protein_id AS in_cluster,
       coalesce(m.models, []) AS models, p.sequence
FROM clusters c
JOIN called o ON o.genome = c.genome AND o.scaffold = c.scaffold
  AND o.protein_id BETWEEN c.first_protein_id - 20 AND c.last_protein_id + 20
JOIN proteins p ON p.genome = o.genome AND p.protein = o.protein
LEFT JOIN gene_models m ON m.genome = o.genome AND m.protein = o.protein
