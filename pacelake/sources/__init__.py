"""Readers for raw tables, message logs and text files, all with explicit schemas."""
