"""DataFrame-in, DataFrame-out operators of the wallet engine."""
