"""End-to-end batch jobs from stored input to stored output, each safe to rerun if interrupted."""
