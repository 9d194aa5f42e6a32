called_range AS (
  SELECT genome, regexp_extract(protein, '^(.*)_([0-9]+)$', 1) AS scaffold,
         min(TRY_CAST(regexp_extract(protein, '^(.*)_([0-9]+)$', 2) AS BIGINT)) AS scaffold_first,
         max(TRY_CAST(regexp_extract(protein, '^(.*)_([0-9]+)$', 2) AS BIGINT)) AS scaffold_last
  FROM orfs
  WHERE TRY_CAST(regexp_extract(protein, '^(.*)_([0-9]+)$', 2) AS BIGINT) IS NOT NULL
  GROUP BY 1, 2)
SELECT c.genome, c.scaffold, c.first_protein_id, c.last_protein_id, r.scaffold_first, r.scaffold_last,
       c.first_protein_id = r.scaffold_first AS at_start, c.last_protein_id = r.scaffold_last AS at_end
FROM clusters c JOIN called_range r USING (genome, scaffold)
WHERE c.first_protein_id = r.scaffold_first OR c.last_protein_id = r.scaffold_last
