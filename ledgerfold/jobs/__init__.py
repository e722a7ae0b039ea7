"""Jobs that read inputs and write files or tables to an output directory."""
