SELECT p.genome, p.protein, p.query_name, p.full_score,
       p.genome IN (SELECT genome FROM protein_files) AS has_protein_file
FROM projected p ANTI JOIN orfs o ON o.genome = p.genome AND o.protein = p.protein
