"""Readers for files, object stores and databases."""
