"""Text preprocessing for LLM training: filtering, deduplication, secret redaction, tokenization and packing.

Nothing else in the library imports this package. Its operators take DataFrames; ``jobs`` applies
them to the tables in a data directory.
"""
