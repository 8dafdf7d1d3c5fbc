"""Sources: table loading, encoding-aware export readers, the image manifest."""
