"""Jobs that load dumps into keyed tables and keep derived tables up to date."""
