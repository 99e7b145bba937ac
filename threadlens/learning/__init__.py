"""Statistical models of threads: mixture models, thread types and cross-validated predictions."""
