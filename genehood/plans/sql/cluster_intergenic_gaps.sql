cluster_steps AS (
  SELECT c.genome, c.scaffold, c.first_protein_id, o.protein_id, lag(o.protein_id) OVER w AS prev_protein_id,
         o.start_bp - 1 - max(o.end_bp) OVER (
           PARTITION BY c.genome, c.scaffold, c.first_protein_id ORDER BY o.protein_id, o.start_bp, o.end_bp
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_bp
  FROM clusters c JOIN called o ON o.genome = c.genome AND o.scaffold = c.scaffold
    AND o.protein_id BETWEEN c.first_protein_id AND c.last_protein_id
  WINDOW w AS (PARTITION BY c.genome, c.scaffold, c.first_protein_id ORDER BY o.protein_id, o.start_bp, o.end_bp))
SELECT * FROM cluster_steps WHERE prev_protein_id IS NOT NULL
