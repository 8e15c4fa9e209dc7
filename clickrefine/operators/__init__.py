"""DataFrame operators: raw-to-silver transformations and skew-resistant building blocks."""
