"""Column expressions: the wire codec, arrival ticks and the rate rule."""
