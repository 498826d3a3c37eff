"""DataFrame-to-DataFrame operators: flattening, reductions, merges, history, reports."""
