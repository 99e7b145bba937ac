"""Readers and writers for input tables, text dumps, versioned outputs and saved models."""
