"""Data sources and sinks: input files, the event topic and the stored tables."""
