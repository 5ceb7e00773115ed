"""Readers for stored tables and landing files."""
