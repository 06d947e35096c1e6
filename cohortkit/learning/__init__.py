"""Data-parallel training, scoring, cross-validation and hyperparameter search."""
