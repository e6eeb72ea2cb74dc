"""Readers with declared schemas and the atomic feature-snapshot sink."""
