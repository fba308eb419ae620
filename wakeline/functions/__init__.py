"""Column expressions for LSNs, JSON, cell types, subjects and timestamps."""
