"""Plans that fit models to the readings."""
