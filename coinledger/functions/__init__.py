"""Column-level helpers: exact decimals, UTC days and the valuation formulas."""
