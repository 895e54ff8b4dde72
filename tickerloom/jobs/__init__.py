"""Batch jobs. Each takes inputs and a target, publishes once, and returns the new snapshot."""
