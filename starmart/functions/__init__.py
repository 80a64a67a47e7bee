"""Column builders: text parsing, calendar attributes and row rules."""
