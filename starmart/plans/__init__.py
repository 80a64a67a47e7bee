"""Plans of the loan warehouse engine."""
