"""Readers for source extracts and storage for output tables."""
