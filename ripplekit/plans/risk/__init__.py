"""Jobs that import labels, propagate their risk, and report on the results."""
