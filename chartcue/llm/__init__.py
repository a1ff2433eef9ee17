"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with a 64-bit `doc_id` and a `text` column. Unless otherwise
documented, they preserve all rows and columns and append their output columns, overwriting input
columns of the same name. Null text is treated as empty, and empty input produces an empty result.
"""
