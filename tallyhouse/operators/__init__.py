"""DataFrame transformations used to compose jobs and reports."""
