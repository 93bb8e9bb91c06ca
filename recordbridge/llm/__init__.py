"""Preparation of text collections: filters, de-duplication, mixing, tokens and vector search."""
