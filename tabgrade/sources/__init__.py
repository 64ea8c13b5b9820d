"""Sources: table loading, delimited-text scans, header handling and ingestion."""
