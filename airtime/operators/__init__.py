"""DataFrame transformations: load pipeline steps and the generic operators they build on."""
