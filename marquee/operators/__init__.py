"""DataFrame operators: relational building blocks, text features,
similarity, graph components and sketches."""
