"""Building, merging, correcting and reading the marts."""
