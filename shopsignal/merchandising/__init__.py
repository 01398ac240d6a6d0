"""Merchandising: product recommendations, trends, alerts and product associations."""
