"""Table readers, review CSV files, file ingestion and JSON publishing."""
