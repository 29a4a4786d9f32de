"""DataFrame-to-DataFrame operators: orders, ranking, customers, cohorts, sales, quality, models."""
