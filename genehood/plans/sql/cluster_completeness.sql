expected AS (
  SELECT list_sort(list(DISTINCT gene)) AS expected_genes FROM gene_labels),
fullest AS (
  SELECT * FROM clusters
  QUALIFY row_number() OVER (PARTITION BY genome ORDER BY len(genes) DESC, scaffold, first_protein_id) = 1)
SELECT f.genome, f.scaffold, f.first_protein_id, f.last_protein_id,
       min(k.start_bp) AS start_bp, max(k.end_bp) AS end_bp, len(f.genes) AS n_genes,
       len(f.genes) / len(e.expected_genes) AS completeness,
       [g FOR g IN e.expected_genes IF NOT list_contains(f.genes, g)] AS missing_genes
FROM fullest f CROSS JOIN expected e
JOIN kept k ON k.genome = f.genome AND k.scaffold = f.scaffold
  AND k.protein_id BETWEEN f.first_protein_id AND f.last_protein_id
GROUP BY f.genome, f.scaffold, f.first_protein_id, f.last_protein_id, f.genes, e.expected_genes
