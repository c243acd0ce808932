"""DataFrame-to-DataFrame operators. Keys, predicates and values are Column arguments."""
