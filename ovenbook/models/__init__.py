"""Forecasts and fitted models."""
