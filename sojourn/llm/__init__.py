"""Text corpus preprocessing for LLM training: archiving, filtering, deduplication and tokenization.

Nothing else in the library depends on this subpackage.
"""
