"""Writers for file exports and quarantined rows."""
