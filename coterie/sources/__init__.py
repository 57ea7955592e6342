"""Readers and writers for input tables, CSV exports, text reports and keyed tables."""
