"""Forecasting, segmentation and recommendation models, fit on order lines and saved as tables."""
