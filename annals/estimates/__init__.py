"""Sketches and sampling for approximate results without scanning or retaining the full dataset."""
