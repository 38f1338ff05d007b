"""Readers for the raw tables and the plain-text exchange formats."""
