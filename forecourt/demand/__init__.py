"""Reservation outcomes, demand forecasting and loss risk scoring."""
