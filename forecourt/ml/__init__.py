"""Models fitted from statistics that Spark aggregates in a single pass over the data."""
