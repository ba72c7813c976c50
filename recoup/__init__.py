"""Revenue consolidation and payback reporting for a portfolio of publishing accounts, on Spark."""
