"""Country analytics: lookups, summaries, change history and land borders."""
