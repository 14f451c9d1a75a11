"""Reading landed export lines, typed parsing, ingest and output sinks."""
