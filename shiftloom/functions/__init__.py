"""Column expressions for timestamp arithmetic and the feeds' wire formats."""
