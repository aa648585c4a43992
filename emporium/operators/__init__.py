"""DataFrame-to-DataFrame operators: staging, surrogate ids, versioning, checks, sketches."""
