"""General-purpose DataFrame operations designed to avoid task skew from hot keys."""
