SELECT path, 'input' AS kind,
       split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_genomic', 1) AS genome
FROM (SELECT DISTINCT path FROM genome_inputs)
UNION ALL SELECT path, 'proteins', genome FROM protein_files
UNION ALL SELECT path, 'hits', genome FROM hit_files
