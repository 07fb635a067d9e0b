"""Preparation of language-model training text: filters, extraction,
near-duplicate search, archives and packing, as Spark jobs."""
