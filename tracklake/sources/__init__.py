"""Readers of landed tables and captured API responses."""
