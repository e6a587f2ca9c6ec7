"""Table operators: cleaning, data-quality checks and dimension joins."""
