fasta_counts AS (
  SELECT genome, path, record_no, protein, sequence,
         1 + CAST(ceil(length(sequence) / 75.0) AS BIGINT) AS n_lines
  FROM proteins),
fasta_offsets AS (
  SELECT *, coalesce(sum(n_lines) OVER (PARTITION BY genome ORDER BY path, record_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM fasta_counts),
fasta_rows AS (
  SELECT genome, protein, sequence, before, unnest(range(0, n_lines)) AS i FROM fasta_offsets)
SELECT genome, CAST(before + 1 + i AS BIGINT) AS line_no,
       CASE WHEN i = 0 THEN '>' || protein ELSE substr(sequence, CAST((i - 1) * 75 + 1 AS BIGINT), 75) END AS line
FROM fasta_rows
