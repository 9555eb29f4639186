"""Analytical queries over conformed events, journeys and requests."""
