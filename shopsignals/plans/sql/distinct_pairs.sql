SELECT DISTINCT * FROM union_pairs
