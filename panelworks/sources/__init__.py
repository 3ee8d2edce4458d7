"""Readers for the raw inputs: panel tables, landed API responses and landed CSV lines."""
