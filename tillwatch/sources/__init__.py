"""Data sources and sinks: tables, file streams, topics, databases and the output store."""
