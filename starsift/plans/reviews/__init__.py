"""Analyses of the stored reviews: labels, vocabulary, n-grams and search."""
