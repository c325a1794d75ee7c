"""Use manually labeled pairs to evaluate the matching rule and train a better one."""
