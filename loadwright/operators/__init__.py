"""DataFrame transformations. None of them assumes a uniform key distribution."""
