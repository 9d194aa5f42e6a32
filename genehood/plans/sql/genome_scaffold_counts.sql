SELECT genome, count(DISTINCT scaffold) AS n_scaffolds FROM kept GROUP BY genome
