codir_prev AS (
  SELECT *, lag(protein_id) OVER w AS prev_pid, lag(strand) OVER w AS prev_strand
  FROM annotated
  WINDOW w AS (PARTITION BY genome, scaffold ORDER BY protein_id, query_name, gene_name)),
codir_runs AS (
  SELECT *, sum(CASE WHEN prev_pid IS NULL OR protein_id - prev_pid > 2 OR strand <> prev_strand THEN 1 ELSE 0 END)
              OVER (PARTITION BY genome, scaffold ORDER BY protein_id, query_name, gene_name
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM codir_prev)
SELECT genome, scaffold, min(strand) AS strand, min(protein_id) AS first_protein_id,
       max(protein_id) AS last_protein_id, count(*) AS n_rows, count(DISTINCT protein_id) AS n_proteins,
       list_sort(list(DISTINCT gene_name)) AS genes
FROM codir_runs GROUP BY genome, scaffold, run_no HAVING count(*) > 1
