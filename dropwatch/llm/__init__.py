"""Preparation of language-model training text: tokens, de-duplication, filters, archives and packing."""
