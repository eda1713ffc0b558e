"""Forecasting models for oil, gas and water rates, and explanations of their predictions."""
