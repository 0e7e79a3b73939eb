"""Column expressions: strict parsers for dirty text, money arithmetic and fingerprints."""
