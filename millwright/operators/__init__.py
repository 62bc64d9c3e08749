"""DataFrame operators: header mapping, landing, dedupe with audit, version merges."""
