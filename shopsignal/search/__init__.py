"""Product search: embeddings, the stored index, and retrieval by text or by vector."""
