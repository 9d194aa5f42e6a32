SELECT * FROM with_distances
