"""Forecasting, machine learning models and replenishment planning."""
