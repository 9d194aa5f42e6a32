SELECT genome, scaffold,
       list({'protein_id': protein_id, 'query_name': query_name, 'start_bp': start_bp, 'end_bp': end_bp,
             'strand': strand, 'gene_name': gene_name, 'color': color}
            ORDER BY protein_id, query_name, gene_name) AS features
FROM kept GROUP BY genome, scaffold
