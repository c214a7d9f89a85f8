"""Plans that read rows from the stored tables."""
