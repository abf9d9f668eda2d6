"""Data sources and sinks: exported tables, the landing zone, the lake and scratch space."""
