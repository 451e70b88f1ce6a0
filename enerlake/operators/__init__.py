"""DataFrame-to-DataFrame jobs of the metering domain, one module per subject."""
