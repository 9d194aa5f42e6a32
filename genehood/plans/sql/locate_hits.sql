SELECT p.genome, p.protein, p.scaffold, p.protein_id, o.start_bp, o.end_bp, o.strand, p.query_name,
       p.full_evalue, p.full_score, p.dom_evalue, p.dom_score
FROM projected p JOIN orfs o ON o.genome = p.genome AND o.protein = p.protein
