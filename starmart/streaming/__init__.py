"""Streaming of the loan warehouse engine."""
