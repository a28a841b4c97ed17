"""Reading and writing tables: explicit schemas, quarantine side outputs and
order-preserving part files."""
