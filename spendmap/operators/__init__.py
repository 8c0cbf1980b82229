"""DataFrame-to-DataFrame operators: counts and rankings, the geo join, spend, change logs."""
