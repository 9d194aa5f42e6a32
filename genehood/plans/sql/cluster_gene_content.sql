SELECT genome, gene_name, count(*) AS n_rows, count(DISTINCT protein) AS n_proteins FROM kept GROUP BY genome, gene_name
