"""Operators: features, models, model store, metrics, profiles and batch checks."""
