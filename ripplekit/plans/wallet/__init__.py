"""Jobs that profile the wallet graph and maintain its tables."""
