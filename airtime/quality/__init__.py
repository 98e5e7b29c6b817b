"""Data quality checks on the load's inputs, and audit reports on how the load processes them."""
