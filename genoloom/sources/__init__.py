"""Readers and writers for the tables and file formats of a genotyping study."""
