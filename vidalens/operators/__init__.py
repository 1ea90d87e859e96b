"""DataFrame transformations. Callers are responsible for paths and for writing results."""
