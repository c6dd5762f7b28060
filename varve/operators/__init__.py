"""Generic DataFrame operators, independent of the quote and flight domains."""
