SELECT s.genome,
       coalesce(bool_or(k.gene_name = 'lqsA'), false) AS "lqsA",
       coalesce(bool_or(k.gene_name = 'lqsB'), false) AS "lqsB",
       coalesce(bool_or(k.gene_name = 'lqsC'), false) AS "lqsC",
       coalesce(bool_or(k.gene_name = 'lqsD'), false) AS "lqsD",
       coalesce(bool_or(k.gene_name = 'lqsE'), false) AS "lqsE",
       coalesce(bool_or(k.gene_name = 'lqsF'), false) AS "lqsF",
       coalesce(bool_or(k.gene_name = 'lqsG'), false) AS "lqsG",
       coalesce(bool_or(k.gene_name = 'lqsH'), false) AS "lqsH",
       coalesce(bool_or(k.gene_name = 'lqaK'), false) AS "lqaK",
       coalesce(bool_or(k.gene_name = 'lqaR'), false) AS "lqaR",
       coalesce(bool_or(k.gene_name = 'lqaT'), false) AS "lqaT",
       coalesce(bool_or(k.gene_name = 'lqaZ'), false) AS "lqaZ",
       coalesce(bool_or(k.gene_name = 'sigX'), false) AS "sigX",
       coalesce(list_sort(list(DISTINCT k.gene_name) FILTER (WHERE k.gene_name NOT IN (
         'lqsA', 'lqsB', 'lqsC', 'lqsD', 'lqsE', 'lqsF', 'lqsG', 'lqsH', 'lqaK', 'lqaR', 'lqaT', 'lqaZ', 'sigX'))), []) AS other_genes
FROM searched s LEFT JOIN kept k USING (genome) GROUP BY s.genome
