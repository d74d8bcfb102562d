"""Data I/O: explicit schemas, versioned tables, label snapshots and document collections."""
