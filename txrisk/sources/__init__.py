"""Data sources and sinks: tables, topics, replays and the shared working directory."""
