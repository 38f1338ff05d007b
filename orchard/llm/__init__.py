"""Operators for preparing language-model training data, and the models they train."""
