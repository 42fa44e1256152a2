"""Reports on the warehouse and its source feeds, implemented as DataFrame transformations."""
