"""Reading the input tables and the stored bronze, silver and gold tables."""
