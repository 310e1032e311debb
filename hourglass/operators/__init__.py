"""DataFrame operators: roll-ups, lookups, de-duplication, checks and sketches."""
