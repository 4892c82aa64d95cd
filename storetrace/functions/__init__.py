"""Column expressions and the few Pandas UDFs the jobs need."""
