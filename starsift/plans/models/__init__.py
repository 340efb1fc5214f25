"""Machine learning models. Predictors are saved, reloaded, and evaluated on held-out data."""
