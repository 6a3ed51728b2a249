"""Readers and writers for input tables, power files and job output tables."""
