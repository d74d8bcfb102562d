"""Tests for the corpus operators. All texts, keys, insults and pages in these tests are synthetic."""
