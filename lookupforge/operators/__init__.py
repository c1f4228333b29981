"""Table-level operators: domain builds, assembly, checks and reports."""
