"""Column-expression helpers: cleaning, date rules and calendar attributes."""
