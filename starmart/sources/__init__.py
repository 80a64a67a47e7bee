"""Sources of the loan warehouse engine."""
