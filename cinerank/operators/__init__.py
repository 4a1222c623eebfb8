"""DataFrame operators: catalog, profiles, features, neighbours, ranking."""
