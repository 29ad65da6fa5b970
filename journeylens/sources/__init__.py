"""Readers and writers for the site tables and the stage tables."""
