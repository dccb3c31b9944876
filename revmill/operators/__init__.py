"""DataFrame operators that Spark lacks, or whose built-in form would send a hot key to one task."""
