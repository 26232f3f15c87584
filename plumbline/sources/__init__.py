"""Data sources and sinks: input tables, the planning file share and stored tables."""
