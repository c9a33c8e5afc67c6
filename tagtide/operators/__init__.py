"""DataFrame transformations shared by the batch plans, streams and models."""
