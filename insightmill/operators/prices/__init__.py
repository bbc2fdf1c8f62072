"""Forecasting the next price change from historical windows with a similar pattern."""
