"""Query plan helpers: size checks, hot-key splitting and lineage truncation."""
