"""Jobs that keep state between runs: the full workflow, its dry run and the incremental tables."""
