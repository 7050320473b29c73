"""Readers, parsers and writers for trip tables, raw CSV lines and published output."""
