g AS (SELECT genome FROM protein_files UNION SELECT genome FROM hit_files)
SELECT g.genome,
       coalesce((SELECT count(*) FROM orfs o WHERE o.genome = g.genome), 0) AS n_orfs,
       coalesce((SELECT count(*) FROM hits h WHERE h.genome = g.genome), 0) AS n_hits,
       coalesce((SELECT count(*) FROM annotated a WHERE a.genome = g.genome), 0) AS n_annotated,
       coalesce((SELECT count(*) FROM kept k WHERE k.genome = g.genome), 0) AS n_kept,
       coalesce((SELECT count(DISTINCT scaffold) FROM kept k WHERE k.genome = g.genome), 0) AS n_kept_scaffolds
FROM g
