"""Native Spark column expressions. These never trigger a job."""
