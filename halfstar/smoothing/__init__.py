"""Univariate smoothers: linear regression, k-nearest neighbours (kNN) and LOESS."""
