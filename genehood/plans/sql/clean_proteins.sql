SELECT genome, protein, sequence FROM proteins
