"""Define, build, validate, load and read the star schema warehouse."""
