"""Text corpus preparation for language model training: extraction, filtering, deduplication, audits and tokenization.

Operators take DataFrames with a ``text`` column, plus an integer ``doc_id`` when they compare documents.
Operators that add columns overwrite existing columns of the same name and preserve all others.
The rest of the library does not depend on this package.
"""
