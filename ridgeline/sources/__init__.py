"""Readers for stored tables and for raw landed files (CSV lines, JSON documents, logs)."""
