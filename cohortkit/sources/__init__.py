"""Readers and writers for tables, raw input files, reports, features and models."""
