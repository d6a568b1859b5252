"""DataFrame -> DataFrame operators.  None of them reads a path or the clock."""
