"""DataFrame operators: cleaning, scaling, splits, the kNN join, votes, metrics."""
