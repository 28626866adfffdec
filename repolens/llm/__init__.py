"""Operators and a pipeline that prepare text collections for language-model training."""
