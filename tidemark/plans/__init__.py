"""Jobs over the event logs. Each job function takes a SparkSession and the
folder holding the log tables and returns its result DataFrame; ``write_*``
functions persist results where the job has side tables."""
