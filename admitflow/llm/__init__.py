"""Training-data operators: cleaning, deduplicating, scoring and packing text corpora."""
