"""Bronze-to-silver ingestion: type casting, validation and deduplication of raw input."""
