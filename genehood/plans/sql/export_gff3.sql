genes AS (
  SELECT k.genome, k.scaffold, first_protein_id, protein_id, protein, min(start_bp) AS start_bp, max(end_bp) AS end_bp,
         min(strand) AS strand,
         -- Scaffold, protein and gene names, with every byte coded that a sequence name may not hold.
         list_transform(list_concat([k.scaffold, protein], list_sort(list(DISTINCT gene_name))), lambda x:
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(x), '~', '%7E'),
             '%3A', ':'), '%5E', '^'), '%2A', '*'), '%24', '$'), '%40', '@'), '%21', '!'), '%2B', '+'), '%3F', '?'), '%7C', '|')) AS coded
  FROM kept k JOIN clusters c
    ON c.genome = k.genome AND c.scaffold = k.scaffold AND k.protein_id BETWEEN first_protein_id AND last_protein_id
  GROUP BY k.genome, k.scaffold, first_protein_id, protein_id, protein),
entries AS (
  SELECT DISTINCT genome, NULL AS scaffold, NULL AS first_protein_id, 0 AS level, NULL AS protein_id, NULL AS protein,
         '##gff-version 3' AS line
  FROM genes
  UNION ALL
  SELECT genome, scaffold, first_protein_id, 1, NULL, NULL,
         concat_ws(chr(9), any_value(coded[1]), '.', 'gene_group', min(start_bp), max(end_bp), '.', '.', '.',
                   'ID=' || any_value(coded[1]) || ':' || first_protein_id)
  FROM genes GROUP BY genome, scaffold, first_protein_id
  UNION ALL
  SELECT genome, scaffold, first_protein_id, 2, protein_id, protein,
         concat_ws(chr(9), coded[1], '.', 'gene', start_bp, end_bp, '.', CASE strand WHEN 1 THEN '+' ELSE '-' END, '.',
                   'ID=' || coded[2] || ';Parent=' || coded[1] || ':' || first_protein_id || ';Name=' || array_to_string(coded[3:], '/'))
  FROM genes)
SELECT genome, row_number() OVER (PARTITION BY genome
         ORDER BY scaffold NULLS FIRST, first_protein_id, level, protein_id, protein) AS line_no, line
FROM entries
