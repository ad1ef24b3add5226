"""Plans: the study context that wires the steps together, the named queries and the
jobs that write their tables."""
