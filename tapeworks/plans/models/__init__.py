"""Jobs that fit models to the recorded feeds."""
