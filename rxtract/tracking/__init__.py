"""Table-backed experiment tracking: runs, logs, events and the model registry."""
