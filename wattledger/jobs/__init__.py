"""Restartable batch jobs that maintain tables under an output folder."""
