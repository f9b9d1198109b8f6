"""Cleaning and profiling of listening data: play counts, artist aliases and the catalogue."""
