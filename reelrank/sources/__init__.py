"""Table schemas, raw text-file parsing, storage and stream sources."""
