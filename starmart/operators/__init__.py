"""Operators of the loan warehouse engine."""
