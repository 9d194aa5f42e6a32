SELECT query_name, count(*) AS n_hits, count(DISTINCT genome) AS n_genomes,
       max(full_score) AS max_full_score, min(full_evalue) AS min_full_evalue,
       query_name IN (SELECT query_name FROM labels) AS labelled
FROM hits GROUP BY query_name
