"""Column expressions: unit handling, calendar and strict timestamp parsing, recoding, JSON flattening."""
