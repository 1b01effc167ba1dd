"""Readers for the input tables and folders, and the stored tables that the jobs write."""
