"""Column expressions, and the few numpy routines that run inside tasks."""
