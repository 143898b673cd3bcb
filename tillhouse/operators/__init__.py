"""General-purpose DataFrame operators that take keys and columns as arguments and stay parallel under key skew."""
