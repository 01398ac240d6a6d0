"""Customer interest scores by category and brand, and reports on those scores."""
