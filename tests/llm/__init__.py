"""Tests for the corpus operators. All texts, insults and addresses used here are synthetic."""
