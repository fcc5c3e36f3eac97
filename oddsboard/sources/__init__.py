"""Table sources and history sinks."""
