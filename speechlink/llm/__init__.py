"""Training-data operators: classify, filter, deduplicate, mix, shard and pack document text."""
