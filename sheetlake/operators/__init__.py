"""DataFrame -> DataFrame operators, grouped by the lake job they serve."""
