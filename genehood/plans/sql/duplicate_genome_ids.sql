SELECT genome, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM (SELECT DISTINCT path,
             split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_genomic', 1) AS genome
      FROM genome_inputs)
GROUP BY genome HAVING count(*) >= 2
