SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name, full_evalue, full_score, dom_evalue, dom_score, color FROM (
  SELECT *, row_number() OVER (PARTITION BY genome, query_name ORDER BY full_score DESC, scaffold, protein_id, gene_name, protein, start_bp, end_bp, strand, full_evalue, dom_evalue, dom_score, color) AS rn FROM annotated)
WHERE rn = 1
