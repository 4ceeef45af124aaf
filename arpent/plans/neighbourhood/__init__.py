"""Neighbourhood data: transit stops, shops, schools, health services and district scores."""
