"""Column expressions for JSON documents, timezone-naive timestamps and spherical geometry."""
