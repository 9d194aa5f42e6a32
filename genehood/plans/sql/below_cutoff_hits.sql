SELECT genome, count(*) FILTER (WHERE c.tc_seq IS NOT NULL AND p.full_score < c.tc_seq) AS n_below, count(*) AS n_hits
FROM projected p LEFT JOIN cutoffs c USING (query_name) GROUP BY genome
HAVING count(*) FILTER (WHERE c.tc_seq IS NOT NULL AND p.full_score < c.tc_seq) > 0
