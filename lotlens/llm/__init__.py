"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization, packing and search."""
