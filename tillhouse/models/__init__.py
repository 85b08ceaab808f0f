"""Models built on warehouse data. Predictive models are trained on data before a cutoff and evaluated on later data."""
