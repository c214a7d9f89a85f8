"""Plans that update results incrementally from a stream."""
