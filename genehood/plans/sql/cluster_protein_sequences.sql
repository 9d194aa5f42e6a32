SELECT k.gene_name, k.genome, k.protein, k.query_name, k.full_score, p.sequence
FROM kept k JOIN proteins p ON p.genome = k.genome AND p.protein = k.protein
