"""Column expressions: text parsing and recommendation scores."""
