"""DataFrame transformations. Callers are responsible for reading inputs and writing outputs."""
