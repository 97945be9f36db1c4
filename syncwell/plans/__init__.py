"""Named queries: each takes a SparkSession and the folder holding the tables, plus optional
parameters, and returns a DataFrame.  Jobs that write outputs live in ``syncwell.plans.jobs``."""
