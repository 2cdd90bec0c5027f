"""DataFrame-to-DataFrame operators: snapshots, formatters, matching, metrics."""
