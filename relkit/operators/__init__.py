"""Generic DataFrame operators: ids, changes, integrity rules, cascades, lookups, sketches."""
