"""Output sinks that are safe to interrupt and rerun."""
