"""Column functions: string splitting, hashing, number text and message parsing."""
