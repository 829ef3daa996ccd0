"""Column-level helpers: text normalization, stable hashing, statistics on aggregated rows."""
