"""Readers for landing folders, ZIP archives, CSV files and record tables."""
