"""Fraud classifiers, hyperparameter tuning and ensembles."""
