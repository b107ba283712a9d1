"""Imputation and forecasting models for commodities, freight charges and demand."""
