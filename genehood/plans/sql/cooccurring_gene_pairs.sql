pairs AS (
  SELECT c.genome, a.g AS gene_a, b.g AS gene_b
  FROM (SELECT row_number() OVER () AS cid, * FROM clusters) c,
       (SELECT cid2, unnest(genes) AS g FROM (SELECT row_number() OVER () AS cid2, genes FROM clusters)) a,
       (SELECT cid3, unnest(genes) AS g FROM (SELECT row_number() OVER () AS cid3, genes FROM clusters)) b
  WHERE a.cid2 = c.cid AND b.cid3 = c.cid AND a.g < b.g)
SELECT gene_a, gene_b, count(*) AS n_clusters, count(DISTINCT genome) AS n_genomes FROM pairs GROUP BY gene_a, gene_b
