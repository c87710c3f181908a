"""Models trained on event data. Predictive models use only data from before their cutoff."""
