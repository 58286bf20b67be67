"""DataFrame-in, DataFrame-out operators for the friend graph and baskets."""
