free_genes AS (
  SELECT DISTINCT c.genome, c.protein, EXISTS (
           SELECT 1 FROM kept k WHERE k.genome = c.genome AND k.scaffold = c.scaffold
             AND k.protein_id BETWEEN c.protein_id - 2 AND c.protein_id + 2) AS near
  FROM called c WHERE (c.genome, c.protein) NOT IN (SELECT (genome, protein) FROM annotated)),
near_share AS (
  SELECT count(*) FILTER (WHERE near) / count(*) AS share FROM free_genes JOIN searched USING (genome)),
model_genes AS (
  SELECT DISTINCT p.query_name, f.genome, f.protein, f.near
  FROM projected p JOIN free_genes f ON f.genome = p.genome AND f.protein = p.protein
  WHERE p.query_name NOT IN (SELECT hmm_name FROM gene_labels))
SELECT query_name, count(*) AS n_genes, count(*) FILTER (WHERE near) AS n_near,
       count(DISTINCT genome) FILTER (WHERE near) AS n_near_genomes,
       count(*) FILTER (WHERE near) / count(*) / nullif((SELECT share FROM near_share), 0) AS enrichment
FROM model_genes GROUP BY query_name
