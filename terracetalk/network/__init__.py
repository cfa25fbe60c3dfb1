"""Graph analyses of entities that are mentioned in the same tweets."""
