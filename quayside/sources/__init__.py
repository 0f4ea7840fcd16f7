"""File input and output: stages, formats, external tables, exports and backups."""
