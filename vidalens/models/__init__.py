"""Models trained on the registry. Each is fitted on aggregates, so the registry is scanned once."""
