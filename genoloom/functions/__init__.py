"""Column expressions, and the vectorised helpers that run on Arrow batches inside tasks."""
