"""Table sources and sinks: declared schemas, readers, snapshot writers."""
