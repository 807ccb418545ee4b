"""Shared helpers for corpus operators: flat arrays, words, batched UDFs and packed shuffles."""
