"""Parse raw API responses into typed records."""
