"""Composed census jobs: the model, its quality checks, the reports and the full refresh."""
