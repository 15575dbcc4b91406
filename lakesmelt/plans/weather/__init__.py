"""Point weather forecasts and their locations."""
