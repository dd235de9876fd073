"""General-purpose DataFrame operators that return exact results and keep tasks balanced under key skew."""
