"""Table-level operators: ingest, search, vocabularies, lookups, validation and keys."""
