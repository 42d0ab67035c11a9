"""Models trained on the event log. Predictive models train only on data up to a cutoff date."""
