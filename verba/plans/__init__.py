"""Table builders: silver cleaning, the gold star, aggregates, rules and reports."""
