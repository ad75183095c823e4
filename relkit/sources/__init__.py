"""Table descriptions, readers and writers."""
