"""Jobs that write to the lake. Each can be rerun after an interruption and reports its results."""
