"""Column builders: point parsing, indices, paths, load columns, JSON documents."""
