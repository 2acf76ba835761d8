"""DataFrame-to-DataFrame operators: dedup, ordinals, audit, registry, scoring, monitoring."""
