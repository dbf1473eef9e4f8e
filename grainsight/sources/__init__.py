"""Storage I/O: input tables, landed source files, output sinks and persisted state."""
