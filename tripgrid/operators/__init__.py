"""DataFrame steps: filters, projections, aggregates, rankings, sketches and the validation report."""
