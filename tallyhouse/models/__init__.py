"""Model fitting. All data scans run in Spark; only bounded-size parameters reach the driver."""
