"""Brute-force reference implementations, written directly from each job's rules, for verifying the Spark jobs."""
