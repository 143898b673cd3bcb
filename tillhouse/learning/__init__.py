"""Models trained on raw events. Predictive models are trained on data before a cutoff and evaluated after it."""
