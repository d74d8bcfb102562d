"""Risk labels, scoring and propagation over the wallet graph."""
