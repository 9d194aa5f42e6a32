SELECT *, row_number() OVER (ORDER BY genome, scaffold, protein_id, query_name, gene_name,
                                   upstream_dist DESC, downstream_dist) AS position FROM kept
