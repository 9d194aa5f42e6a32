SELECT genome, protein, start_bp, end_bp, strand FROM orfs
