SELECT genome, min(path) AS protein_path FROM protein_files
WHERE genome NOT IN (SELECT genome FROM hit_files) GROUP BY genome
