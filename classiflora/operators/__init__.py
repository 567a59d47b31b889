"""DataFrame operators, including validation, profiling and the two classifiers."""
