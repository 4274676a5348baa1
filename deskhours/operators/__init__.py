"""DataFrame transformations: the report steps and their building blocks."""
