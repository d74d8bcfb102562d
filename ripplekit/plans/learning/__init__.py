"""Jobs that train, evaluate and apply linear models and sigmoid networks."""
