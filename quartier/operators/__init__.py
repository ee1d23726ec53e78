"""DataFrame transformations that take their input tables as arguments and write only scratch tables."""
