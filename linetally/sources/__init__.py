"""Reading landed lines: line tables, text files, typed CSV scans and validated ingest."""
