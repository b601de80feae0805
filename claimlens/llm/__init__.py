"""Operators for preparing language-model training data: web archives, language and quality
filters, near-duplicate detection, decontamination, mixing and sharding."""
