"""DataFrame-to-DataFrame operators: ids, graphs, merges, documents, access."""
