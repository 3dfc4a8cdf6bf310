"""Training-data operators: deduplication, toxicity, tokenization, mixing, search and chat."""
