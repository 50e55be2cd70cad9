"""Incrementally update stored flights and their features as flights are added and corrected."""
