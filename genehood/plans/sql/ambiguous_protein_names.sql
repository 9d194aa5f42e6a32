SELECT protein, count(DISTINCT genome) AS n_genomes FROM orfs GROUP BY protein HAVING count(DISTINCT genome) >= 2
