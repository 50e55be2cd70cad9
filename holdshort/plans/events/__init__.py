"""History and peer features applied to a generic table of user events."""
