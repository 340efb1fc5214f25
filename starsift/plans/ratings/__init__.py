"""Analyses of the stored ratings: rankings, audiences, distributions, trends and raters."""
