"""Readers and writers for catalog tables, CSV files and incrementally written tables."""
