"""DataFrame-to-DataFrame transformations. They do not publish output or modify configuration."""
