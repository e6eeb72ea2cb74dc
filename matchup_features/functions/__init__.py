"""Column-level functions: name resolution, event-time parsing and derived measures."""
