"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, mix, shard and pack tables of documents. Nothing else in the
library depends on this package.
"""
