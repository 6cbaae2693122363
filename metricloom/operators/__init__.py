"""Analytics implemented as DataFrame transformations. Operators never publish output."""
