"""Data I/O: declared schemas, readers, staging, table storage and scratch space."""
