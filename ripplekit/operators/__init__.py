"""Core algorithms. Operators take DataFrames and return DataFrames or small models."""
