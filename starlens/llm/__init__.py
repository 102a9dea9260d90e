"""Training-data operators: scoring, deduplicating, tokenising and packing text documents."""
