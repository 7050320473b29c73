"""Complete analyses and jobs built from the operators."""
