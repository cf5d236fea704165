"""Schema definitions, readers and writers for all tables and file formats."""
