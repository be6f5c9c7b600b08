"""Business rules and reports, implemented as DataFrame transformations that do not write to tables."""
