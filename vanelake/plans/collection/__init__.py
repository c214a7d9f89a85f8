"""Plans that fetch API responses and publish them."""
