"""Statistical models. Spark aggregates the ticks; local solvers only see the aggregates."""
