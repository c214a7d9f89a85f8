"""Plans that expose individual pipeline steps for debugging incorrect values."""
