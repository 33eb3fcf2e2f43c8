"""Named batch jobs built from the operators: backfills, reports and producer jobs."""
