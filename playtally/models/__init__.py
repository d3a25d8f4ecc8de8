"""Forecasting and prediction. Feature engineering, fitting and scoring run on the executors."""
