"""DataFrame operators: joins, ordering, sampling, splits and profiles."""
