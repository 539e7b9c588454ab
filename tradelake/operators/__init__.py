"""Table operators: pure ``DataFrame -> DataFrame`` functions, no I/O."""
