"""DataFrame-to-DataFrame transformations that perform no file I/O."""
