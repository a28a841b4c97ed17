"""DataFrame-to-DataFrame operators: text indexing, ordering, clustering,
neighbour search and bounded-memory sketches."""
