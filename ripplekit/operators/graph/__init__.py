"""Algorithms on directed, weighted graphs."""
