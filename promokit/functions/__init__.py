"""Column functions: payload codecs, fail-soft JSON extraction and calendar days."""
