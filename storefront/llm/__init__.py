"""Preparing large text collections for language-model training."""
