SELECT path, genome, n_lines, last_line FROM (
  SELECT path, count(*) AS n_lines, arg_max(line, line_no) AS last_line FROM tbl_lines GROUP BY path) t
JOIN hit_files USING (path)
WHERE regexp_replace(last_line, '^\s+|\s+$', '', 'g') <> '# [ok]'
