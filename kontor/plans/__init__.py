"""Table builders and runs: the lake flow, the basic flow, reports, loads and scheduled runs."""
