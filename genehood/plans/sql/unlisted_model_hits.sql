SELECT query_name, count(*) AS n_hits, count(DISTINCT genome) AS n_genomes FROM hits
WHERE query_name NOT IN (SELECT query_name FROM labels) GROUP BY query_name
