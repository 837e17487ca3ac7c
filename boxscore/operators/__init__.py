"""Table-level operators: filters, enrichment joins, goal logic, aggregates, padding."""
