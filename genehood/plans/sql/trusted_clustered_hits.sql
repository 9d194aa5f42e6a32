sub_annotated AS (SELECT p.genome, p.scaffold, p.protein_id, p.protein, o.start_bp, o.end_bp, o.strand, p.query_name,
         l.gene_name, p.full_evalue, p.full_score, p.dom_evalue, p.dom_score, l.color
  FROM trusted p
  JOIN orfs o ON o.genome = p.genome AND o.protein = p.protein
  JOIN labels l ON l.query_name = p.query_name),
sub_dist AS (
  SELECT *, protein_id - (lag(protein_id) OVER w) AS up, (lead(protein_id) OVER w) - protein_id AS down
  FROM sub_annotated WINDOW w AS (PARTITION BY genome, scaffold ORDER BY protein_id, query_name, gene_name))
SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name, full_evalue, full_score, dom_evalue, dom_score, color, coalesce(up, 3) AS upstream_dist, coalesce(down, 3) AS downstream_dist
FROM sub_dist WHERE coalesce(up, 3) <= 2 OR coalesce(down, 3) <= 2
