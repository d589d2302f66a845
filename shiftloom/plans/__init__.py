"""Production planning: assign orders to machines and time slots."""
