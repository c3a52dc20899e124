"""Readers and writers: input tables, raw exports, feature files, models and versioned outputs."""
