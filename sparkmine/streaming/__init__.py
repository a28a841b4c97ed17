"""Structured Streaming jobs: running word counts, a continuously maintained
inverted index, first-seen keywords, hourly counts, line deduplication, and
scoring of arriving points and queries against fixed models."""
