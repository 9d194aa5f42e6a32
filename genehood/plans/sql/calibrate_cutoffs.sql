scored AS (
  SELECT genome, scaffold, protein_id, protein, query_name, max(full_score) AS score, list(DISTINCT gene_name) AS own
  FROM annotated GROUP BY ALL),
judged AS (
  SELECT query_name, score,
         EXISTS (SELECT 1 FROM annotated a
                 WHERE a.genome = s.genome AND a.scaffold = s.scaffold
                   AND abs(a.protein_id - s.protein_id) BETWEEN 1 AND 2 AND NOT list_contains(s.own, a.gene_name)) AS supported
  FROM scored s),
totals AS (
  SELECT query_name, count(*) FILTER (supported) AS n_supported, count(*) FILTER (NOT supported) AS n_isolated
  FROM judged GROUP BY query_name),
reached AS (
  SELECT c.query_name, c.score, count(*) FILTER (j.supported) AS s, count(*) FILTER (NOT j.supported) AS i
  FROM (SELECT DISTINCT query_name, score FROM judged) c
  JOIN judged j ON j.query_name = c.query_name AND j.score >= c.score
  GROUP BY ALL),
best AS (
  SELECT query_name, score AS cutoff, s / n_supported - i / n_isolated AS separation
  FROM reached JOIN totals USING (query_name)
  WHERE n_supported > 0 AND n_isolated > 0
  QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY s * n_isolated - i * n_supported DESC, score) = 1)
SELECT query_name, n_supported, n_isolated, cutoff, separation, tc_seq
FROM totals LEFT JOIN best USING (query_name) LEFT JOIN cutoffs USING (query_name)
