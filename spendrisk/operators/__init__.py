"""DataFrame transformations and model fitting. Operators do not read or write named files."""
