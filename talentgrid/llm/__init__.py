"""Preparation of language-model training data: extraction, filtering, de-duplication, mixing and packing."""
