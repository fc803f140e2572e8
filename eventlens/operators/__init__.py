"""DataFrame transformations that are independent of sources and sinks and can be chained with ``transform``."""
