"""DataFrame transformations, with one module per event processing or monitoring step."""
