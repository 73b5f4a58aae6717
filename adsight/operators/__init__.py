"""DataFrame-to-DataFrame operators: reports, tags, profiles, geo, graph."""
