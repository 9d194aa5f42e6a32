-- Shared CTEs of the reference queries: the analysis tables computed with plain SQL.
-- Input views: faa_lines, tbl_lines, hmm_lines, gene_labels, genome_inputs.
faa_text AS (
  SELECT path, line_no, regexp_replace(line, '\s+$', '') AS text FROM faa_lines),
faa_tagged AS (
  SELECT path, line_no, text,
         max(CASE WHEN starts_with(text, '>') THEN line_no END)
           OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_no
  FROM faa_text WHERE text <> ''),
records AS (
  SELECT path, record_no,
         max(CASE WHEN line_no = record_no THEN substr(text, 2) END) AS header,
         coalesce(string_agg(CASE WHEN line_no <> record_no THEN text END, '' ORDER BY line_no), '') AS sequence
  FROM faa_tagged WHERE record_no IS NOT NULL
  GROUP BY path, record_no),
proteins AS (
  SELECT split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_genomic', 1) AS genome,
         split_part(header, ' # ', 1) AS protein, sequence, path, record_no
  FROM records),
headers AS (
  SELECT path, line_no AS record_no, substr(regexp_replace(line, '\s+$', ''), 2) AS header
  FROM faa_lines WHERE starts_with(line, '>')),
orfs AS (
  SELECT split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_genomic', 1) AS genome,
         split_part(header, ' # ', 1) AS protein,
         CAST(split_part(header, ' # ', 2) AS BIGINT) AS start_bp,
         CAST(split_part(header, ' # ', 3) AS BIGINT) AS end_bp,
         CAST(split_part(header, ' # ', 4) AS INTEGER) AS strand
  FROM headers),
protein_files AS (
  SELECT DISTINCT path,
         split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '_genomic', 1) AS genome
  FROM faa_lines),
hit_files AS (
  SELECT DISTINCT path,
         split_part(regexp_replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''),
                                   '^(.*)_cleaned_.*$', '\1'), '_genomic', 1) AS genome
  FROM tbl_lines),
hit_body AS (
  SELECT path, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM tbl_lines
  WHERE NOT starts_with(line, '#') AND regexp_matches(line, '\S')),
hit_split AS (
  SELECT path, line_no, line,
         regexp_extract(t, '^(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(.*)$', ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9', 'f10', 'f11', 'f12', 'f13', 'f14', 'f15', 'f16', 'f17', 'f18', 'f19']) AS f,
         CAST(least(len(string_split_regex(t, '\s+')), 19) AS INTEGER) AS n_fields
  FROM hit_body),
hit_checked AS (
  SELECT *,
         f.f1 <> ''
         AND regexp_full_match(f.f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f.f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f.f7, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f.f8, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f.f9, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f.f10, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f.f11, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND TRY_CAST(f.f12 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f12, '[+-]?[0-9]+')
         AND TRY_CAST(f.f13 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f13, '[+-]?[0-9]+')
         AND TRY_CAST(f.f14 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f14, '[+-]?[0-9]+')
         AND TRY_CAST(f.f15 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f15, '[+-]?[0-9]+')
         AND TRY_CAST(f.f16 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f16, '[+-]?[0-9]+')
         AND TRY_CAST(f.f17 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f17, '[+-]?[0-9]+')
         AND TRY_CAST(f.f18 AS INTEGER) IS NOT NULL AND regexp_full_match(f.f18, '[+-]?[0-9]+') AS ok
  FROM hit_split),
hits AS (
  SELECT hf.genome,
         f.f1 AS target_name, f.f2 AS target_accession, f.f3 AS query_name, f.f4 AS query_accession,
         CAST(f.f5 AS DOUBLE) AS full_evalue, CAST(f.f6 AS DOUBLE) AS full_score, CAST(f.f7 AS DOUBLE) AS full_bias,
         CAST(f.f8 AS DOUBLE) AS dom_evalue, CAST(f.f9 AS DOUBLE) AS dom_score, CAST(f.f10 AS DOUBLE) AS dom_bias,
         CAST(f.f11 AS DOUBLE) AS exp,
         CAST(f.f12 AS INTEGER) AS reg, CAST(f.f13 AS INTEGER) AS clu, CAST(f.f14 AS INTEGER) AS ov,
         CAST(f.f15 AS INTEGER) AS env, CAST(f.f16 AS INTEGER) AS dom, CAST(f.f17 AS INTEGER) AS rep,
         CAST(f.f18 AS INTEGER) AS inc, f.f19 AS description
  FROM hit_checked c JOIN hit_files hf USING (path)
  WHERE ok),
projected AS (
  SELECT genome, target_name AS protein,
         regexp_extract(target_name, '^(.*)_([0-9]+)$', 1) AS scaffold,
         CAST(regexp_extract(target_name, '^(.*)_([0-9]+)$', 2) AS BIGINT) AS protein_id,
         query_name, full_evalue, full_score, dom_evalue, dom_score
  FROM hits),
labels AS (
  SELECT hmm_name AS query_name, gene AS gene_name, color FROM gene_labels),
annotated AS (
  SELECT p.genome, p.scaffold, p.protein_id, p.protein, o.start_bp, o.end_bp, o.strand, p.query_name,
         l.gene_name, p.full_evalue, p.full_score, p.dom_evalue, p.dom_score, l.color
  FROM projected p
  JOIN orfs o ON o.genome = p.genome AND o.protein = p.protein
  JOIN labels l ON l.query_name = p.query_name),
with_distances AS (
  SELECT *, protein_id - (lag(protein_id) OVER w) AS upstream_dist,
            (lead(protein_id) OVER w) - protein_id AS downstream_dist
  FROM annotated
  WINDOW w AS (PARTITION BY genome, scaffold ORDER BY protein_id, query_name, gene_name)),
kept AS (
  SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name,
         full_evalue, full_score, dom_evalue, dom_score, color,
         coalesce(upstream_dist, 3) AS upstream_dist, coalesce(downstream_dist, 3) AS downstream_dist
  FROM with_distances
  WHERE coalesce(upstream_dist, 3) <= 2 OR coalesce(downstream_dist, 3) <= 2),
hmm_text AS (
  SELECT path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM hmm_lines),
hmm_tagged AS (
  SELECT *, max(CASE WHEN starts_with(t, 'HMMER3') THEN line_no END)
              OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_no
  FROM hmm_text),
hmm_ends AS (
  SELECT path, record_no, min(CASE WHEN t = '//' THEN line_no END) AS end_no
  FROM hmm_tagged WHERE record_no IS NOT NULL GROUP BY path, record_no),
hmm_values AS (
  SELECT h.path, h.record_no, h.line_no, regexp_extract(h.t, '^(\S+)', 1) AS tag,
         regexp_replace(regexp_replace(h.t, '^\S+', ''), '^\s+|\s+$', '', 'g') AS value
  FROM hmm_tagged h JOIN hmm_ends e ON e.path = h.path AND e.record_no = h.record_no
  WHERE e.end_no IS NULL OR h.line_no < e.end_no),
catalogue AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.hmm$', '') AS library,
         arg_min(value, line_no) FILTER (WHERE tag = 'NAME') AS query_name,
         arg_min(value, line_no) FILTER (WHERE tag = 'ACC') AS accession,
         TRY_CAST(arg_min(value, line_no) FILTER (WHERE tag = 'LENG') AS INTEGER) AS length,
         TRY_CAST(string_split_regex(regexp_replace(arg_min(value, line_no) FILTER (WHERE tag = 'TC'), ';\s*$', ''), '\s+')[1] AS DOUBLE) AS tc_seq,
         TRY_CAST(string_split_regex(regexp_replace(arg_min(value, line_no) FILTER (WHERE tag = 'TC'), ';\s*$', ''), '\s+')[2] AS DOUBLE) AS tc_dom
  FROM hmm_values GROUP BY path, record_no),
cutoffs AS (
  SELECT query_name, max(tc_seq) AS tc_seq FROM catalogue GROUP BY query_name),
trusted AS (
  SELECT p.* FROM projected p JOIN cutoffs c USING (query_name)
  WHERE c.tc_seq IS NOT NULL AND p.full_score >= c.tc_seq),
orientation AS (
  SELECT g.genome, coalesce(a.strand = -1, false) AS invert
  FROM (SELECT DISTINCT genome FROM kept) g
  LEFT JOIN (SELECT genome, first(strand ORDER BY scaffold, protein_id, query_name) AS strand
             FROM kept WHERE gene_name = 'lqsA' GROUP BY genome) a USING (genome)),
spans AS (
  SELECT genome, scaffold,
         first(start_bp ORDER BY protein_id, query_name, gene_name) AS span_start,
         first(end_bp ORDER BY protein_id DESC, query_name DESC, gene_name DESC) AS span_end
  FROM kept GROUP BY genome, scaffold),
oriented AS (
  SELECT k.genome, k.scaffold, k.protein_id, k.query_name, k.gene_name,
         CASE WHEN o.invert THEN s.span_start + s.span_end - k.end_bp ELSE k.start_bp END AS start_bp,
         CASE WHEN o.invert THEN s.span_start + s.span_end - k.start_bp ELSE k.end_bp END AS end_bp,
         CAST(CASE WHEN o.invert THEN -k.strand ELSE k.strand END AS INTEGER) AS strand,
         k.color, o.invert
  FROM kept k JOIN orientation o USING (genome) JOIN spans s USING (genome, scaffold)),
cluster_tagged AS (
  SELECT *, sum(CASE WHEN upstream_dist IS NULL OR upstream_dist > 2 THEN 1 ELSE 0 END)
              OVER (PARTITION BY genome, scaffold ORDER BY protein_id, query_name, gene_name
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cluster_no
  FROM with_distances),
clusters AS (
  SELECT genome, scaffold, min(protein_id) AS first_protein_id, max(protein_id) AS last_protein_id,
         count(*) AS n_rows, count(DISTINCT protein_id) AS n_proteins,
         list_sort(list(DISTINCT gene_name)) AS genes
  FROM cluster_tagged GROUP BY genome, scaffold, cluster_no HAVING count(*) > 1),
searched AS (
  SELECT genome FROM protein_files INTERSECT SELECT genome FROM hit_files),
called AS (
  SELECT *, regexp_extract(protein, '^(.*)_([0-9]+)$', 1) AS scaffold,
         TRY_CAST(regexp_extract(protein, '^(.*)_([0-9]+)$', 2) AS BIGINT) AS protein_id
  FROM orfs WHERE regexp_matches(protein, '_[0-9]+$'))
