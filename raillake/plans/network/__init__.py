"""Rail network analysis of the warehouse: station service levels, connectivity and reachability."""
