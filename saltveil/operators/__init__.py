"""DataFrame-to-DataFrame operators: order state, analytics, masking, checks, audits."""
