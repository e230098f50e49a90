"""DataFrame operators: lookup enrichment, unit rollups, release diffs, payload parsing, checks and sketches."""
