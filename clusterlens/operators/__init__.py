"""Distributed operators: features, k-means, quality, quantiles, outliers, profiles."""
