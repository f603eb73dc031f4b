"""Models trained on historical activity. Predictive models are evaluated against later outcomes."""
