"""Rate estimation, forecasting and scoring models."""
