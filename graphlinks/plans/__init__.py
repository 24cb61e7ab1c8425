"""The model pipeline, the whole batch jobs, and the named queries."""
