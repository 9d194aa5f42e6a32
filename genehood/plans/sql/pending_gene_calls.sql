registered AS (
  SELECT genome, first(path ORDER BY listed_at, path) AS path, min(listed_at) AS listed_at,
         count(DISTINCT path) AS n_paths
  FROM (SELECT DISTINCT path, listed_at,
               split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_genomic', 1) AS genome
        FROM genome_inputs)
  GROUP BY genome)
SELECT genome, path FROM registered WHERE genome NOT IN (SELECT genome FROM protein_files)
