anchor_near AS (
  SELECT *,
         max(CASE WHEN gene_name = 'lqsA' THEN protein_id END)
           OVER (PARTITION BY genome, scaffold ORDER BY protein_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS before_id,
         min(CASE WHEN gene_name = 'lqsA' THEN protein_id END)
           OVER (PARTITION BY genome, scaffold ORDER BY protein_id RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after_id
  FROM annotated),
anchor_dist AS (
  SELECT *, CASE WHEN before_id IS NULL THEN after_id - protein_id
                 WHEN after_id IS NULL THEN protein_id - before_id
                 ELSE least(protein_id - before_id, after_id - protein_id) END AS anchor_dist
  FROM anchor_near)
SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name,
       full_evalue, full_score, dom_evalue, dom_score, color, anchor_dist
FROM anchor_dist WHERE anchor_dist <= 2
