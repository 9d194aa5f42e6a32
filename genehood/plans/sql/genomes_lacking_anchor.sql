SELECT genome, count(*) AS n_rows FROM kept GROUP BY genome HAVING count(*) FILTER (WHERE gene_name = 'lqsA') = 0
