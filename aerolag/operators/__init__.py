"""DataFrame transformations. They are independent of storage paths and write nothing except checkpoints."""
