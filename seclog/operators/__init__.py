"""DataFrame -> DataFrame jobs: normalisation, routing, detection rules and reports."""
