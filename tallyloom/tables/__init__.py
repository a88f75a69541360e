"""Named numeric training tables and the request log used to maintain them."""
