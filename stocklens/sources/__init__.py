"""Reading and typing the six tables."""
