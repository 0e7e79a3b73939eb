"""Ovenbook: batch and streaming analytics for the order lines of a network of pizza kitchens."""

__version__ = "0.1.0"
