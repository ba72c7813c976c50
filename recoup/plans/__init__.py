"""End-to-end jobs, from inputs to published tables."""
