"""Forecasting models, and the backtests that compare them."""
