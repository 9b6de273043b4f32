"""Source definition models, schema resolution, and the loader that runs them."""
