"""Readers for the input tables and for snapshot documents."""
