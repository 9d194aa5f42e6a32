ts AS (SELECT CAST(range AS INTEGER) AS t FROM range(0, 21)),
nd AS (SELECT genome, scaffold, least(upstream_dist, downstream_dist) AS d FROM with_distances)
SELECT ts.t,
       (SELECT count(*) FROM nd WHERE d <= ts.t) AS n_rows,
       (SELECT count(DISTINCT (genome, scaffold)) FROM nd WHERE d <= ts.t) AS n_scaffolds,
       (SELECT count(DISTINCT genome) FROM nd WHERE d <= ts.t) AS n_genomes
FROM ts
