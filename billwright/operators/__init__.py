"""DataFrame-to-DataFrame jobs, one module per business area."""
