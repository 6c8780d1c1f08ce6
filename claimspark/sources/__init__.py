"""Readers and writers for source tables, incoming files, scratch space and job outputs."""
