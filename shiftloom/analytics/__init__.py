"""Batch analyses of machines, orders, operators, disruptions and published plans."""
