SELECT genome, scaffold, protein_id, protein, start_bp, end_bp, strand, query_name, gene_name, full_evalue, full_score, dom_evalue, dom_score, color, coalesce(upstream_dist, 21) AS upstream_dist, coalesce(downstream_dist, 21) AS downstream_dist
FROM with_distances WHERE coalesce(upstream_dist, 21) <= 20 OR coalesce(downstream_dist, 21) <= 20
