"""Multi-step jobs built from the operators: key assignment, request queues, loading."""
