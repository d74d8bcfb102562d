"""Linear models and two-layer sigmoid networks."""
