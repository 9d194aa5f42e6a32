SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name,
       full_evalue, full_score, dom_evalue, dom_score, coalesce(color, '3') AS color,
       CAST(coalesce(upstream_dist, 3) AS DOUBLE) AS upstream_dist,
       CAST(coalesce(downstream_dist, 3) AS DOUBLE) AS downstream_dist
FROM with_distances
