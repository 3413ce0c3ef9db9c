"""Column expressions: the month rule, account classes, money sums, ratios and display labels."""
