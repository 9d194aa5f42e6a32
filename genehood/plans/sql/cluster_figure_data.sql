SELECT t.genome, t.scaffold, c.n_scaffolds AS panels, o.invert, s.span_start,
       s.span_end - s.span_start + 1 AS span_length, t.features
FROM (SELECT genome, scaffold,
             list({'protein_id': protein_id, 'query_name': query_name, 'start_bp': start_bp, 'end_bp': end_bp,
                   'strand': strand, 'gene_name': gene_name, 'color': color}
                  ORDER BY protein_id, query_name, gene_name) AS features
      FROM oriented GROUP BY genome, scaffold) t
JOIN spans s USING (genome, scaffold)
JOIN (SELECT genome, count(DISTINCT scaffold) AS n_scaffolds FROM kept GROUP BY genome) c USING (genome)
JOIN orientation o USING (genome)
