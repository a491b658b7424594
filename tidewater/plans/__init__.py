"""Named jobs: each function takes a session and the folder holding the raw tables
and returns the job's result DataFrame.  Whole jobs that also write their outputs
live beside them (``run_*`` functions)."""
