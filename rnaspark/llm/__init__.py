"""Operators for preparing language-model training data: deduplication,
language identification, scans, extraction, quality scores, mixing, packing."""
