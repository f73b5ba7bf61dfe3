"""Livability-score regressors: features, split, scaling, forest, network, bundles."""
