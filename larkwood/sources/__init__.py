"""Data I/O: table schemas, text formats, versioned tables and scratch storage."""
