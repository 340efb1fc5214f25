"""Co-rating analysis: movie similarity, user similarity and association rules."""
