"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with a `text` column and, where documents must be identified, an integer `doc_id`.
Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Operators that add columns overwrite existing
columns of the same name and preserve all others. Text is never truncated.
"""
