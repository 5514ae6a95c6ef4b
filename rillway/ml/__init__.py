"""Feature transforms, batched inference and clustering."""
