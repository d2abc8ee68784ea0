"""DataFrame-to-DataFrame operators for demand, inventory and procurement analytics."""
