"""Training-data preparation: scoring, filtering, near-duplicate search and packing of text corpora."""
