sub_annotated AS (SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name, full_evalue, full_score, dom_evalue, dom_score, color FROM (
  SELECT *, row_number() OVER (PARTITION BY genome, protein ORDER BY full_score DESC, query_name, gene_name,
                               scaffold, protein_id, start_bp, end_bp, strand, full_evalue, dom_evalue, dom_score, color) AS rn
  FROM annotated) WHERE rn = 1),
sub_dist AS (
  SELECT *, protein_id - (lag(protein_id) OVER w) AS up, (lead(protein_id) OVER w) - protein_id AS down
  FROM sub_annotated WINDOW w AS (PARTITION BY genome, scaffold ORDER BY protein_id, query_name, gene_name))
SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name, full_evalue, full_score, dom_evalue, dom_score, color, coalesce(up, 3) AS upstream_dist, coalesce(down, 3) AS downstream_dist
FROM sub_dist WHERE coalesce(up, 3) <= 2 OR coalesce(down, 3) <= 2
