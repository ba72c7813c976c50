"""Reports on revenue by business line and period, payback, and roster reconciliation."""
