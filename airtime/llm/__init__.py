"""Text corpus preprocessing for LLM training. The rest of the library doesn't depend on it."""
