"""Pipelines that compose operators over an estate's tables, shared by jobs, streams and queries."""
