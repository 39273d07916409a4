"""Segmentation, scoring and forecasting models trained on historical ERP data.

Each predictive model is trained only on data available as of its cutoff date. Predictions are
returned alongside actual outcomes so that accuracy can be evaluated.
"""
