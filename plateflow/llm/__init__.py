"""Preparation of language-model training text: filters, deduplication,
decontamination, extraction, token counts, sharding and packing."""
