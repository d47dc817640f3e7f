"""I/O for warehouse tables, incoming CSV files and scratch space."""
