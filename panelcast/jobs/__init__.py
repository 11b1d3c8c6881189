"""Batch entry points. Each takes its input and an output folder, and publishes its tables there as one release."""
