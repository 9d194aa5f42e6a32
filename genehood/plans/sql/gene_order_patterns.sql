per_scaffold AS (
  SELECT genome, scaffold, list(gene_name ORDER BY protein_id, query_name, gene_name) AS genes
  FROM kept GROUP BY genome, scaffold)
SELECT array_to_string(CASE WHEN o.invert THEN list_reverse(genes) ELSE genes END, '>') AS pattern,
       count(*) AS n_scaffolds, count(DISTINCT genome) AS n_genomes
FROM per_scaffold JOIN orientation o USING (genome)
GROUP BY 1
