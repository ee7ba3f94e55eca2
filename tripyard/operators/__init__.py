"""DataFrame -> DataFrame building blocks that take keys and columns as arguments."""
