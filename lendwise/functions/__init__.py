"""Schemas and shared column expressions."""
