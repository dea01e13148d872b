"""Water meter analytics: consumption, leaks, audits and usage profiles."""
