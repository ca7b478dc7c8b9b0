"""DataFrame-to-DataFrame operators over stations, inventory and observations."""
